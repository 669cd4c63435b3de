"""Parse articles from news socket frames and match them to subscriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.json import (
    allow_duplicate_keys,
    as_integer,
    needs_escaping,
    items,
    get_json_field,
    parse_json,
    escape_literals,
    unescape_literals,
)
from tickerloom.operators.rows import compute_once
from tickerloom.operators.skew import join_lookup

ALL_SYMBOLS = "*"


def parse_frame_articles(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per item, with the item's JSON in ``line``.

    Non-article items get a ``reject_reason``. A frame that is not a JSON array yields a single rejected row.
    """
    allow_duplicate_keys(frames.sparkSession)
    parsed = compute_once(frames, "_items", items(parse_json(F.col("raw_frame"))))
    is_malformed = F.col("_items").isNull()
    frame = F.col("raw_frame")
    exact_json = F.transform(
        items(parse_json(escape_literals(frame))),
        lambda item: unescape_literals(F.to_json(item)),
    )
    exact_json = F.coalesce(F.when(needs_escaping(frame), exact_json), F.array())
    pairs = F.arrays_zip("_items", exact_json).cast(
        "array<struct<_item:variant,_exact:string>>"
    )
    rows = parsed.filter(is_malformed | (F.size("_items") > 0)).select(
        "frame_id", F.when(is_malformed, frame).alias("_broken"), pairs.alias("_pairs")
    )
    rows = rows.select(
        "frame_id", "_broken", F.posexplode_outer("_pairs").alias("item_index", "_pair")
    )
    article = F.col("_pair._item")
    article_id = as_integer(get_json_field(article, "id", "variant"))
    symbols = get_json_field(article, "symbols", "array<string>")
    return rows.select(
        "frame_id",
        "item_index",
        F.get(symbols, 0).alias("route_key"),
        article_id.alias("id"),
        *[
            get_json_field(article, name).alias(name)
            for name in ("headline", "url", "updated_at")
        ],
        symbols.alias("symbols"),
        F.coalesce("_pair._exact", F.to_json(article), "_broken").alias("line"),
        F.when(article.isNull(), "bad_frame")
        .when(article_id.isNull(), "no_article")
        .alias("reject_reason"),
    )


def mentions_any(tickers: Sequence[str]) -> Column:
    """Return whether ``symbols`` contains any of ``tickers``. The ``ALL_SYMBOLS`` wildcard matches every row."""
    if ALL_SYMBOLS in tickers:
        return F.lit(True)
    return F.arrays_overlap(
        "symbols", F.lit(list(tickers)).cast("array<string>")
    ).eqNullSafe(True)


def explode_symbols(news: DataFrame) -> DataFrame:
    """Explode ``symbols`` into one row per distinct, non-null ``symbol``."""
    rows = news.withColumn("symbol", F.explode(F.array_distinct("symbols"))).drop(
        "symbols"
    )
    return rows.filter(F.col("symbol").isNotNull())


def match_watchlists(news: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one row per matching watchlist and news row, with the number of matched tickers."""
    tickers = F.array_union(
        F.coalesce("symbols", F.array()), F.array(F.lit(ALL_SYMBOLS))
    )
    news_tickers = news.select(
        "seq", "id", "headline", F.explode(tickers).alias("ticker")
    )
    matches = join_lookup(
        news_tickers, watchlists.select("list_id", "ticker").distinct(), ["ticker"]
    )
    n_matched = F.count_if(F.col("ticker") != ALL_SYMBOLS).cast("int")
    return matches.groupBy("list_id", "seq", "id", "headline").agg(
        n_matched.alias("n_matched")
    )
