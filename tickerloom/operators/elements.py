"""Process filing elements (pages or parsed fragments) and attach their symbols and metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import chunk_array
from tickerloom.functions.filings import share_class_symbols, join_distinct_symbols
from tickerloom.functions.json import as_string
from tickerloom.functions.meta import (
    merge_meta,
    meta_leaves,
    build_meta,
    parse_meta,
    drop_meta_keys,
)
from tickerloom.functions.text import decode_utf8, has_text, pages
from tickerloom.operators.events import normalized_event
from tickerloom.operators.rows import earliest, latest
from tickerloom.operators.skew import salted_join

ELEMENT_KEY = ["source_url", "element_index"]
# Filing event fields that are retained in index records.
EVENT_META_FIELDS = ("title", "form_type", "symbol", "url")


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Drop redelivered elements by deduplicating on ``ELEMENT_KEY``."""
    return elements.dropDuplicates(ELEMENT_KEY)


def _body_pages() -> Column:
    return pages(decode_utf8(F.col("body")))


def has_body() -> Column:
    """Check whether a fetch result has a non-empty body."""
    return F.zeroifnull(F.octet_length("body")) > 0


def split_page_elements(fetch_results: DataFrame) -> DataFrame:
    """Split each fetched text into one element per page, including empty pages."""
    elements = F.posexplode(_body_pages()).alias("element_index", "text")
    return fetch_results.filter(has_body()).select(
        F.col("url").alias("source_url"), elements
    )


def extract_pages_with_symbols(
    documents: DataFrame, pages_per_element: int = 1
) -> DataFrame:
    """Explode each ``body`` into its pages with text and add its ``symbol`` list. With no such pages, emit a null row.

    Equivalent to ``propagate_symbols`` on ``split_page_elements``, but avoids a shuffle as the pages start in one row.
    """
    other_cols = documents.drop("body").columns
    indexed_pages = F.transform(
        "pages",
        lambda text, index: F.struct(index.alias("element_index"), text.alias("text")),
    )
    symbol = join_distinct_symbols(F.flatten(F.transform("pages", share_class_symbols)))
    page_groups = F.transform(
        chunk_array(_body_pages(), pages_per_element),
        lambda group: F.array_join(group, "\f"),
    )
    paged = documents.withColumn("pages", page_groups).withColumn("symbol", symbol)
    return paged.select(
        *other_cols,
        "symbol",
        F.inline_outer(F.filter(indexed_pages, lambda page: has_text(page["text"]))),
    )


def extract_source_symbols(elements: DataFrame) -> DataFrame:
    """Return the share-class ``symbol`` list for each source that mentions at least one."""
    symbols = elements.select(
        "source_url", F.explode(share_class_symbols(F.col("text"))).alias("symbol")
    )
    return symbols.groupBy("source_url").agg(
        join_distinct_symbols(F.collect_set("symbol")).alias("symbol")
    )


def filter_text_elements(elements: DataFrame) -> DataFrame:
    """Return the distinct elements that contain more than markup and punctuation, leaving their text unchanged."""
    return deduplicate_elements(elements.filter(has_text(F.col("text"))))


def propagate_symbols(elements: DataFrame) -> DataFrame:
    """Return the elements with text, each joined to the symbols mentioned anywhere in its source."""
    return salted_join(
        filter_text_elements(elements),
        extract_source_symbols(elements),
        ["source_url"],
        "left",
        elements,
    )


def get_first_elements(elements: DataFrame) -> DataFrame:
    """Return the first element with text for each source, with symbols added as in ``propagate_symbols``."""
    first_elements = earliest(
        elements.filter(has_text(F.col("text"))), ["source_url"], ["element_index"]
    )
    return first_elements.join(extract_source_symbols(elements), "source_url", "left")


def element_meta() -> Column:
    """Return an element's ``meta`` with ``source_url`` added and the parser's large ``orig_elements`` dropped."""
    meta = drop_meta_keys(parse_meta(F.col("meta")), "orig_elements")
    return merge_meta(meta, build_meta({"source_url": F.col("source_url")}))


def event_meta(fields: Sequence[str] = EVENT_META_FIELDS) -> Column:
    """Return a map of the given fields that are present in the decoded event."""
    return F.map_filter(normalized_event(), lambda name, _: name.isin(*fields))


def explode_flattened_meta(elements: DataFrame) -> DataFrame:
    """Explode each element's ``meta`` into one row per leaf, with its flattened key and typed value columns."""
    leaves = deduplicate_elements(elements).select(
        *ELEMENT_KEY, F.inline(meta_leaves(F.col("meta")))
    )
    is_number = F.col("kind") == "number"
    return leaves.select(
        *ELEMENT_KEY,
        F.col("key").alias("flat_key"),
        F.col("kind").alias("value_type"),
        F.when(~is_number, F.col("text")).alias("text_value"),
        F.when(is_number, F.col("text").try_cast("double")).alias("number_value"),
    )


def explode_merged_meta(
    elements: DataFrame, events: DataFrame, model: str
) -> DataFrame:
    """Explode each element's merged metadata into one row per key, with the layer that supplied it.

    In increasing order of precedence, the layers are the source's latest event, the embedder and the element.
    """

    def tag_layer(name: str, meta: Column) -> Column:
        tagged = F.transform_values(meta, lambda _, value: F.struct(F.lit(name), value))
        return F.coalesce(tagged, F.create_map()).cast(
            "map<string,struct<layer:string,value:variant>>"
        )

    source_events = events.select(
        F.col("url").alias("source_url"), "line_id", event_meta().alias("event_meta")
    )
    latest_events = latest(
        source_events.dropna(subset="source_url"), ["source_url"], ["line_id"]
    )
    merged = merge_meta(
        tag_layer("event", F.col("event_meta")),
        tag_layer("embedder", build_meta({"model": F.lit(model)})),
        tag_layer("element", element_meta()),
    )
    joined = salted_join(
        deduplicate_elements(elements), latest_events, ["source_url"], "left"
    )
    return joined.select(
        *ELEMENT_KEY, F.explode(merged).alias("meta_key", "winner")
    ).select(
        *ELEMENT_KEY,
        "meta_key",
        "winner.layer",
        as_string(F.col("winner.value")).alias("text_value"),
        F.to_json("winner.value").alias("value_json"),
    )
