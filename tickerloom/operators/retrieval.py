"""Batch vector retrieval. ``records`` arguments must contain only searchable index records."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.json import get_json_field, parse_json
from tickerloom.functions.times import MICROS_PER_HOUR
from tickerloom.functions.vectors import is_searchable_vector
from tickerloom.operators.cells import nearest_cells
from tickerloom.operators.index import (
    meta_field,
    filter_searchable,
    filter_valid_uploads,
)
from tickerloom.operators.ordered import with_window_columns, min_before
from tickerloom.operators.rows import compute_once, earliest, get_time_bounds, top
from tickerloom.operators.similarity import SearchSpec, find_hits
from tickerloom.operators.skew import salted_join
from tickerloom.schemas import DIMENSIONS
from tickerloom.session import materialize

DEFAULT_TOP_K = 3
ALERT_MIN_SCORE = 0.6
RELATED_PROBES = 8

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def filter_valid_queries(
    questions: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the queries that have a searchable vector."""
    return questions.filter(is_searchable_vector(F.col("vector"), dimensions))


def nearest(
    questions: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's ``k`` nearest records using exhaustive search."""
    return find_hits(questions.select("query_id", "vector"), records, SearchSpec(k))


def count_hits_per_record(
    questions: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the hit count, top-ranked hit count and last query time for each retrieved record.

    Queries are deduplicated by vector, so that repeated vectors are searched only once.
    """
    unique_queries = questions.groupBy("vector").agg(
        F.min("query_id").alias("query_id"),
        F.count("*").alias("times"),
        F.max(F.unix_micros("asked_at")).alias("last"),
    )
    return (
        find_hits(materialize(unique_queries), records, SearchSpec(k))
        .groupBy("id")
        .agg(
            F.sum("times").alias("n_questions"),
            F.sum(F.when(F.col("hit_rank") == 1, F.col("times")).otherwise(0)).alias(
                "n_first"
            ),
            F.timestamp_micros(F.max("last")).alias("last_asked_at"),
        )
    )


def nearest_by_symbol(
    questions: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's nearest records among those whose ``meta`` lists the query's ``symbol``."""

    def extract_symbols(meta: Column) -> Column:
        symbol_arrays = [
            get_json_field(meta, "symbols", "array<string>"),
            F.split(get_json_field(meta, "symbol"), ","),
        ]
        return F.array_union(
            *[F.coalesce(symbols, F.array()) for symbols in symbol_arrays]
        )

    queries = questions.dropna(subset="symbol").select(
        "query_id", "vector", F.array("symbol").alias("groups")
    )
    candidates = records.select(
        "id",
        "vector",
        F.explode(let(parse_json(F.col("meta")), extract_symbols)).alias("group"),
    )
    return find_hits(queries, candidates, SearchSpec(k, grouped=True))


def nearest_sources(
    questions: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's ``k`` nearest sources, scoring each ``url`` by its nearest record."""
    candidates = (
        compute_once(records, "url", meta_field("url"))
        .dropna(subset="url")
        .select("id", "url", "vector")
    )
    return find_hits(
        questions.select("query_id", "vector"), candidates, SearchSpec(k, one_per="url")
    )


def _valid_at_query_time(questions: pa.Table, records: pa.Table) -> np.ndarray:
    query_times = questions["asked"].to_numpy()[:, None]
    return (records["since"].to_numpy() <= query_times) & (
        query_times < records["until"].to_numpy()
    )


def _uploaded_after_query(questions: pa.Table, records: pa.Table) -> np.ndarray:
    return questions["asked"].to_numpy()[:, None] < records["since"].to_numpy()


def _select_timed_queries(questions: DataFrame) -> DataFrame:
    return questions.select(
        "query_id", F.unix_micros("asked_at").alias("asked"), "vector"
    )


def with_validity_periods(
    uploads: DataFrame, sample_source: DataFrame | None = None
) -> DataFrame:
    """Add each valid upload's validity period as ``since`` and ``until``, in epoch microseconds.

    The period ends at the earliest upload time among rows with the same id and a higher ``seq``.
    """
    timestamped = uploads.withColumns(
        {"since": F.unix_micros("uploaded_at"), "age": F.bitwise_not("seq")}
    )
    periods = with_window_columns(
        timestamped.drop("uploaded_at"),
        ["id"],
        ["age"],
        sample_source,
        until=min_before(F.col("since")),
    )
    return periods.drop("age").withColumn(
        "until", F.coalesce("until", F.lit(_MAX_TIMESTAMP_MICROS))
    )


def nearest_as_of(
    questions: DataFrame, periods: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each query's nearest records as of ``asked_at``, in one search of ``with_validity_periods`` output."""
    hits = find_hits(
        _select_timed_queries(questions),
        filter_searchable(periods),
        SearchSpec(k, allowed=_valid_at_query_time),
    )
    return hits.drop("asked", "since", "until")


def nearest_recent_as_of(
    questions: DataFrame, upload_log: DataFrame, k: int = DEFAULT_TOP_K, hours: int = 24
) -> DataFrame:
    """Return each query's nearest records as of ``asked_at``, limited to uploads in the preceding ``hours``."""
    min_time, max_time = get_time_bounds(questions, "asked_at", hours * MICROS_PER_HOUR)
    uploaded_at = F.col("uploaded_at")
    # An upload that is too old for every query can still supersede another, so keep the row but null its vector.
    vector = F.when(uploaded_at >= min_time, F.col("vector")).alias("vector")
    uploads = (
        filter_valid_uploads(upload_log)
        .filter(uploaded_at <= max_time)
        .select("id", "seq", uploaded_at, vector)
    )
    until = F.least("until", F.col("since") + hours * MICROS_PER_HOUR + 1)
    return nearest_as_of(
        questions,
        with_validity_periods(uploads, upload_log).withColumn("until", until),
        k,
    )


def find_first_matches(
    questions: DataFrame, valid_uploads: DataFrame, min_score: float = ALERT_MIN_SCORE
) -> DataFrame:
    """For each query and id, return the first upload after the query that meets ``min_score``."""
    uploads = filter_searchable(valid_uploads).select(
        "id", "seq", F.unix_micros("uploaded_at").alias("since"), "vector"
    )
    matches = find_hits(
        _select_timed_queries(questions),
        uploads,
        SearchSpec(None, min_score, allowed=_uploaded_after_query),
    )
    timestamped = matches.select(
        "query_id",
        "id",
        "seq",
        F.timestamp_micros("since").alias("uploaded_at"),
        "score",
    )
    return earliest(timestamped, ["query_id", "id"], ["seq"])


def probe_count(n_cells: int, k: int = DEFAULT_TOP_K) -> int:
    """Return the default number of cells to probe. Cells are never empty, so ``k`` probes guarantee ``k`` hits."""
    return max(k, math.ceil(2 * math.sqrt(n_cells)))


def nearest_in_cells(
    questions: DataFrame,
    records: DataFrame,
    centroids: DataFrame,
    k: int = DEFAULT_TOP_K,
    n_probes: int | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest records, probing only its nearest cells."""
    probes = nearest_cells(centroids, n_probes or partial(probe_count, k=k))
    queries = questions.select("query_id", "vector", probes.alias("groups"))
    return find_hits(
        queries, records.withColumnRenamed("cell", "group"), SearchSpec(k, grouped=True)
    )


def _is_other_source(questions: pa.Table, records: pa.Table) -> np.ndarray:
    return questions["own_source"].to_numpy()[:, None] != records["source"].to_numpy()


def _find_redundant_duplicates(records: DataFrame, k: int) -> DataFrame:
    """Return the ids of duplicate vectors that can never be hits, so they can be pruned to bound the search cost.

    Identical vectors tie, and the lower id wins. A search excludes one source, so its hits among the duplicates
    are within the ``k`` lowest ids of each source, and within the ``2 * k`` lowest of those.
    """
    top_per_source = top(
        records.select("digest", "source", "id"),
        ["digest", "source"],
        ["id"],
        k,
        "place",
    )
    return records.select("id").join(
        top(top_per_source, ["digest"], ["id"], 2 * k, "place"), "id", "left_anti"
    )


def find_related_records(
    records: DataFrame,
    centroids: DataFrame,
    k: int = DEFAULT_TOP_K,
    n_probes: int = RELATED_PROBES,
) -> DataFrame:
    """For each record of a cell-partitioned index, return the approximate ``k`` nearest from other sources."""
    # A record without a url is treated as its own source.
    source = let(
        meta_field("url"), lambda url: F.xxhash64(url.isNull(), F.coalesce(url, "id"))
    )
    with_source = records.select(
        "id",
        source.alias("source"),
        "cell",
        "vector",
        F.xxhash64("vector").alias("digest"),
    )

    # Skip cells that contain only the record's own source, so that every probed cell has a candidate.
    only_source = (
        F.when(F.min("source") == F.max("source"), F.min("source"))
        .otherwise(0)
        .alias("only_source")
    )
    cells = centroids.join(with_source.groupBy("cell").agg(only_source), "cell")
    probes = nearest_cells(cells, max(n_probes, k), F.col("source"))
    with_probes = materialize(with_source.withColumn("groups", probes))

    queries = with_probes.select(
        F.col("id").alias("own_id"),
        F.col("source").alias("own_source"),
        "groups",
        "vector",
    )
    candidates = with_probes.join(
        materialize(_find_redundant_duplicates(with_probes, k)), "id", "left_anti"
    )
    candidates = candidates.select(
        "id", "source", F.col("cell").alias("group"), "vector"
    )
    hits = find_hits(
        queries,
        candidates,
        SearchSpec(k, key="own_id", grouped=True, allowed=_is_other_source),
        always_tile=True,
    )
    return hits.select(
        F.col("own_id").alias("id"),
        "hit_rank",
        F.col("id").alias("related_id"),
        "score",
    )


def recall_by_probes(
    questions: DataFrame,
    records: DataFrame,
    centroids: DataFrame,
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16),
) -> DataFrame:
    """Compute recall against exact search and the fraction of records scanned for each probe count."""
    n_questions = questions.count()
    n_records = centroids.select(F.zeroifnull(F.sum("size"))).first()[0]
    exact_hit_counts = (
        nearest(questions, records.select("id", "cell", "vector"))
        .groupBy("query_id", "cell")
        .count()
    )
    ranked_cells = F.posexplode(nearest_cells(centroids, max(probe_counts))).alias(
        "place", "cell"
    )
    probes = salted_join(
        questions.select("query_id", ranked_cells),
        centroids.select("cell", "size"),
        ["cell"],
    )

    def compute_fraction(column: str, n_probes: int, total: int) -> Column:
        return F.try_divide(
            F.zeroifnull(F.sum(F.when(F.col("place") < n_probes, F.col(column)))),
            F.lit(total),
        )

    metrics = [
        F.struct(
            F.lit(n_probes).alias("n_probes"),
            F.lit(n_questions).cast("bigint").alias("n_questions"),
            compute_fraction(
                "count", n_probes, n_questions * min(DEFAULT_TOP_K, n_records)
            ).alias("recall"),
            compute_fraction("size", n_probes, n_questions * n_records).alias(
                "scanned_share"
            ),
        )
        for n_probes in probe_counts
    ]
    probe_hits = probes.join(exact_hit_counts, ["query_id", "cell"], "left")
    return probe_hits.agg(F.array(*metrics).alias("rows")).select(F.inline("rows"))
