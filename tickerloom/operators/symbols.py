"""Per-ticker aggregations of news and filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import MICROS_PER_HOUR, utc_date
from tickerloom.operators.news import explode_symbols
from tickerloom.operators.ordered import with_window_columns, count_before, min_before

COVERAGE_WINDOW_MICROS = MICROS_PER_HOUR

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_symbol_reach(news: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct article counts per ticker and UTC day."""
    mentions = explode_symbols(news.dropna(subset="id")).filter(F.col("symbol") != "")
    daily_sketches = mentions.groupBy(
        "symbol", utc_date(F.col("received_at")).alias("arrival_date")
    ).agg(
        F.count("*").alias("n_versions"),
        F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
    )
    # Each ticker's window partition has one sketch per day, regardless of article volume.
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("symbol").orderBy("arrival_date")
    )
    return daily_sketches.select(
        "symbol",
        "arrival_date",
        "n_versions",
        F.hll_sketch_estimate("sketch").alias("day_articles"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_articles"),
    )


def explode_ticker_mentions(news: DataFrame) -> DataFrame:
    """Explode each news row into one row per mentioned ticker."""
    return explode_symbols(news).select(
        F.col("symbol").alias("ticker"), "received_at", "seq", "headline"
    )


def compute_filing_coverage(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count mentions of each filing's ``ticker`` in the hour before and after ``filed_at``, and add the next mention.

    A range join would pair every filing of a busy ticker with every mention in those two hours. Instead, each
    filing adds three marker rows to its ticker's timeline, and the counts are differences of one running count.
    """
    side = F.explode(F.lit([-1, 0, 1])).alias("side")
    markers = filings.select("*", side).withColumn(
        "at", F.unix_micros("filed_at") + F.col("side") * COVERAGE_WINDOW_MICROS
    )
    is_mention = F.col("side").isNull()
    # Sort by descending time, mentions before markers, so each marker counts mentions at or after its timestamp.
    news = mentions.withColumn("at", F.unix_micros("received_at"))
    timeline = markers.unionByName(news, allowMissingColumns=True).withColumn(
        "countdown", -F.col("at")
    )
    windowed = with_window_columns(
        timeline,
        ["ticker"],
        ["countdown", "side", "seq", "id"],
        n_later=count_before(is_mention),
        next=min_before(F.when(is_mention, F.struct("at", "seq", "headline"))),
    )

    def get_marker_value(side: int, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    n_later = F.col("n_later")
    next_in_window = F.when(
        F.col("next.at") < F.col("at") + COVERAGE_WINDOW_MICROS, F.col("next")
    )
    coverage = (
        windowed.filter(~is_mention)
        .groupBy(*filings.columns)
        .agg(
            (get_marker_value(-1, n_later) - get_marker_value(0, n_later)).alias(
                "n_before"
            ),
            (get_marker_value(0, n_later) - get_marker_value(1, n_later)).alias(
                "n_after"
            ),
            get_marker_value(0, next_in_window).alias("next"),
        )
    )
    return coverage.withColumns(
        {"next_seq": F.col("next.seq"), "next_headline": F.col("next.headline")}
    ).drop("next")
