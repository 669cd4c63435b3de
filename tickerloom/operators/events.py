"""Decode raw lines from the news and filing feeds into events."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.json import (
    as_string,
    needs_escaping,
    is_object,
    get_json_item,
    get_json_field,
    members,
    parse_json,
    escape_literals,
    unescape_literals,
)
from tickerloom.functions.meta import build_meta, drop_meta_keys
from tickerloom.functions.text import is_blank
from tickerloom.operators.rejects import filter_accepted
from tickerloom.operators.rows import compute_once


@dataclass(frozen=True)
class DecodeMode:
    """Validation rules for decoding lines into events. A JSON object is a valid shape in every mode.

    pairs: also accept ``[key, object]``.
    any_key: the key of a pair may be any JSON value, not only a string or null.
    needs_url: the event must have a ``url`` or a ``link`` field, and ``link`` takes precedence.
    skips_blank: blank lines are skipped instead of rejected.
    """

    pairs: bool
    any_key: bool = False
    needs_url: bool = True
    skips_blank: bool = False


DECODE_MODES = {
    "envelope": DecodeMode(pairs=True),
    "object": DecodeMode(pairs=False),
    "pair": DecodeMode(pairs=True, any_key=True, needs_url=False, skips_blank=True),
}


def _url_value(event: Column) -> Column:
    return F.coalesce(
        get_json_field(event, "link", "variant"),
        get_json_field(event, "url", "variant"),
    )


def _decode_result(value: Column, mode: DecodeMode) -> Column:
    """Return the envelope key and event of a parsed ``raw_line``, or the reason it was rejected."""

    def build_result(
        key: Column | None = None,
        event: Column | None = None,
        reason: str | None = None,
    ) -> Column:
        fields = F.struct(F.lit(key), F.lit(event), F.lit(reason))
        return fields.cast(
            "struct<envelope_key:string,event:variant,reject_reason:string>"
        )

    def check_required_url(key: Column | None, event: Column) -> Column:
        is_missing = F.lit(mode.needs_url) & _url_value(event).isNull()
        return F.when(is_missing, build_result(reason="missing_url")).otherwise(
            build_result(key, event)
        )

    cases = F.when(value.isNull(), build_result(reason="bad_json")).when(
        is_object(value), check_required_url(None, value)
    )
    if mode.pairs:
        key = get_json_item(value, 0)
        event = get_json_item(value, 1)
        is_valid_key = F.lit(mode.any_key) | F.schema_of_variant(key).isin(
            "STRING", "VOID"
        )
        is_pair = is_object(event) & get_json_item(value, 2).isNull() & is_valid_key
        cases = cases.when(is_pair, check_required_url(as_string(key), event))
        cases = cases.when(
            F.col("raw_line").rlike(r"\A\s*\["), build_result(reason="bad_list")
        )
    return cases.otherwise(build_result(reason="bad_type"))


def decode_lines(lines: DataFrame, mode: str = "envelope") -> DataFrame:
    """Decode each ``raw_line``, adding ``envelope_key``, the unmodified ``event``, ``reject_reason`` and ``url``.

    Rejected lines have a ``reject_reason`` and nulls in the other three columns.
    """
    rules = DECODE_MODES[mode]
    line = F.col("raw_line")
    event = F.col("_verdict.event")
    if rules.skips_blank:
        lines = lines.filter(~is_blank(line))
    decoded = compute_once(
        lines,
        "_verdict",
        let(parse_json(line), lambda value: _decode_result(value, rules)),
    )
    url = (
        _url_value(event).try_cast("string")
        if rules.needs_url
        else get_json_field(event, "url")
    )
    return decoded.select(*lines.columns, "_verdict.*", url.alias("url"))


def decode_in_every_mode(lines: DataFrame) -> DataFrame:
    """Parse each line once and emit a row with its ``reject_reason`` for each ``decode_mode`` that does not skip it."""

    def get_reject_reasons(value: Column) -> Column:
        return F.array(
            *[
                _decode_result(value, rules)["reject_reason"]
                for rules in DECODE_MODES.values()
            ]
        )

    line = F.col("raw_line")
    reasons_by_mode = F.map_from_arrays(
        F.lit(list(DECODE_MODES)), let(parse_json(line), get_reject_reasons)
    )
    skip_blank_modes = [
        name for name, rules in DECODE_MODES.items() if rules.skips_blank
    ]
    decoded = lines.select(
        "*", F.explode(reasons_by_mode).alias("decode_mode", "reject_reason")
    )
    return decoded.filter(
        ~(F.col("decode_mode").isin(skip_blank_modes) & is_blank(line))
    )


def decode_valid_events(lines: DataFrame) -> DataFrame:
    """Decode lines in envelope mode and drop the rejected ones."""
    return filter_accepted(decode_lines(lines))


def field(name: str, as_type: str = "string") -> Column:
    """Extract a field from the ``event`` column, aliased to the field name."""
    return get_json_field(F.col("event"), name, as_type).alias(name)


def _rename_link_to_url(event: Column) -> Column:
    return F.map_concat(
        drop_meta_keys(members(event), "link", "url"),
        build_meta({"url": _url_value(event)}),
    )


def normalized_event() -> Column:
    """Return the fields of the ``event`` column as a map, with ``link`` renamed to ``url``."""
    return _rename_link_to_url(F.col("event"))


def event_json() -> Column:
    """Serialise ``normalized_event`` to JSON, preserving the exact values in ``raw_line``."""
    line = F.col("raw_line")
    escaped_event = let(
        parse_json(escape_literals(line)),
        lambda value: _rename_link_to_url(F.coalesce(get_json_item(value, 1), value)),
    )
    should_escape = F.col("event").isNotNull() & needs_escaping(line)
    return F.when(should_escape, unescape_literals(F.to_json(escaped_event))).otherwise(
        F.to_json(normalized_event())
    )


def merge_feeds(**feeds: DataFrame) -> DataFrame:
    """Union the named batch or streaming DataFrames, tagging each row with its ``feed`` name."""
    tagged = [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
