"""Helpers for document metadata, stored as a map from string keys to JSON values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.json import (
    is_object,
    get_json_field,
    members,
    parse_json,
    add_type_tags,
    remove_type_tags,
)

# Nesting levels to expand in each pass, until no objects remain. The total covers Spark's maximum JSON depth.
_LEVELS_PER_PASS = [1, 3, 12, 48, 192, 768]
_KIND_BY_TYPE_TAG = {
    "s": "string",
    "n": "number",
    "t": "boolean",
    "f": "boolean",
    "[": "list",
}


def parse_meta(text: Column) -> Column:
    """Parse a JSON object into a map. Returns an empty map for nulls, malformed JSON and non-object values."""
    return F.coalesce(
        members(parse_json(text)), F.create_map().cast("map<string,variant>")
    )


def build_meta(columns: dict[str, Column]) -> Column:
    """Build a metadata map from the given columns, omitting null values."""
    map_args = [
        arg
        for key, value in columns.items()
        for arg in (F.lit(key), value.cast("variant"))
    ]
    return F.map_filter(
        F.create_map(*map_args).cast("map<string,variant>"),
        lambda _, value: value.isNotNull(),
    )


def select_meta(event: Column, keys: Sequence[str]) -> Column:
    """Select the given keys from an event, in order. Missing keys are omitted and JSON nulls are kept."""
    return build_meta({key: get_json_field(event, key, "variant") for key in keys})


def drop_meta_keys(meta: Column, *keys: str) -> Column:
    """Drop the given keys from a metadata map."""
    return F.map_filter(meta, lambda key, _: ~key.isin(*keys))


def merge_meta(*meta_maps: Column) -> Column:
    """Merge metadata maps. For duplicate keys, the later value takes precedence even if it is null."""

    def merge_pair(base: Column, overrides: Column) -> Column:
        return F.map_concat(
            F.map_filter(base, lambda key, _: ~F.map_contains_key(overrides, key)),
            overrides,
        )

    return let(
        F.array(*meta_maps),
        lambda maps: F.aggregate(F.slice(maps, 2, len(meta_maps)), maps[0], merge_pair),
    )


def _make_node(key: Column, text: Column) -> Column:
    return F.struct(key.alias("key"), text.alias("text"))


def _is_object(node: Column) -> Column:
    return node["text"].startswith("{")


def _get_children(node: Column) -> Column:
    # Unlike a variant, from_json preserves field order and duplicate keys.
    entries = F.map_entries(F.from_json(node["text"], "map<string,string>"))
    return F.transform(
        entries,
        lambda entry: _make_node(
            F.concat_ws("_", node["key"], F.substr(entry["key"], F.lit(2))),
            entry["value"],
        ),
    )


def _descend(nodes: Column, levels: Column) -> Column:
    def expand_node(node: Column) -> Column:
        return F.when(_is_object(node), _get_children(node)).otherwise(F.array(node))

    expanded = F.aggregate(
        F.array_repeat(F.lit(0), levels),
        nodes,
        lambda acc, _: F.flatten(F.transform(acc, expand_node)),
    )
    return F.when(F.exists(nodes, _is_object), expanded).otherwise(nodes)


def _to_leaf(node: Column) -> Column:
    text = node["text"]
    type_tag = F.left(node["text"], F.lit(1))
    kind_by_tag = F.map_from_arrays(
        F.lit(list(_KIND_BY_TYPE_TAG)), F.lit(list(_KIND_BY_TYPE_TAG.values()))
    )
    untagged = (
        F.when(type_tag == "[", remove_type_tags(text))
        .when(type_tag.isin("s", "n"), F.substr(text, F.lit(2)))
        .otherwise(text)
    )
    kind = F.coalesce(kind_by_tag[type_tag], F.lit("null"))
    return F.struct(
        node["key"].alias("key"), kind.alias("kind"), untagged.alias("text")
    )


def _deduplicate_by_key(nodes: Column) -> Column:
    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )

    sorted_entries = F.sort_array(
        F.transform(
            nodes, lambda node, i: F.struct(node["key"].alias("key"), i.alias("at"))
        )
    )
    return F.transform(
        F.sort_array(let(sorted_entries, keep_last_per_key)["at"]),
        lambda i: let(F.get(nodes, i), _to_leaf),
    )


def meta_leaves(text: Column) -> Column:
    """Extract the leaves of a nested JSON object as structs of ``key``, ``kind`` and ``text``.

    Each key is the leaf's path joined by underscores. For duplicate keys, the last occurrence is kept.
    Arrays are treated as leaves, with compact JSON as their ``text``. Returns null unless the input is a valid object.
    """
    root = _make_node(
        F.lit(None).cast("string"), F.btrim(add_type_tags(text), F.lit(" \t\r\n"))
    )
    initial_nodes = F.when(is_object(parse_json(text)), F.array(root))
    passes = F.slice(
        F.lit(_LEVELS_PER_PASS), 1, 1 + F.regexp_count(text, F.lit(r":\s*\{"))
    )
    return F.aggregate(
        passes,
        initial_nodes.cast("array<struct<key:string,text:string>>"),
        _descend,
        _deduplicate_by_key,
    )


def flatten_meta(text: Column) -> Column:
    """Flatten a JSON object into a single-level metadata map for a search index. Arrays become JSON strings."""

    def to_map_entry(leaf: Column) -> Column:
        string_value = F.when(
            leaf["kind"].isin("string", "list"), leaf["text"].cast("variant")
        )
        return F.struct(
            leaf["key"],
            string_value.otherwise(
                F.parse_json(F.coalesce(leaf["text"], F.lit("null")))
            ),
        )

    return F.map_from_entries(F.transform(meta_leaves(text), to_map_entry))
