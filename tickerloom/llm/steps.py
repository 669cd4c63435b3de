"""DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files.

    A join against a materialized table gets its own shuffle, which lets Spark split skewed partitions.
    Spark cannot do that when the other side comes directly from an aggregation.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count`` from a materialized table, dropping that column.

    The cutoff comes from a histogram of a few hundred bins, which avoids sorting the table and never splits ties.
    """
    rows_per_count = counts.groupBy("count").agg(F.count("*").alias("rows"))
    histogram = rows_per_count.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.sum("rows")
    )
    remaining, cutoff = limit, float("inf")
    for _, min_count, n_rows in sorted(histogram.collect(), reverse=True):
        if n_rows > remaining:
            break
        remaining, cutoff = remaining - n_rows, min_count
    return counts.filter(F.col("count") >= cutoff).drop("count")


def select_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    typed = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    valid = typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the maximum by struct ordering so that the result is deterministic."""
    return (
        df.groupBy("doc_id")
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled ids by hash, returning one row per id with its ``label``."""
    matched_labels = labels.join(df.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return deduplicate_by_id(df.join(F.broadcast(sampled_labels), "doc_id"))
