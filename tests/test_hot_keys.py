"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, grouped, collect_rows
from tickerloom.operators import ordered, skew
from tickerloom.operators.components import find_component_roots
from tickerloom.plans import documents, feeds, filings, retrieval, revisions, symbols
from tickerloom.session import repartition_small_scan


@pytest.fixture(params=["hot keys in the plan", "hot keys in a table"])
def skewed(request, monkeypatch) -> list[dict]:
    if "table" in request.param:
        monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", 1)
    rng = random.Random(5)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b"]
    rows = [
        {"key": rng.choice(keys), "place": n, "value": rng.choice([None, *range(50)])}
        for n in range(200)
    ]
    return rows + [{"key": "alone", "place": 0, "value": 1}]


def test_window_columns_are_correct_across_block_boundaries(spark, hot_keys, skewed):
    value = F.col("value")
    result_df = ordered.with_window_columns(
        spark.createDataFrame(skewed[::-1], "key string, place int, value int"),
        ["key"],
        ["place"],
        previous=ordered.lag(value),
        following=ordered.lead(value),
        most=ordered.max_before(value),
        least=ordered.min_before(value),
        rows=ordered.count_before(),
        later=ordered.count_after(),
        even=ordered.count_before(value % 2 == 0),
    )
    expected = []
    for rows in grouped(skewed, "key").values():
        values = [row["value"] for row in rows] + [None]
        for i, row in enumerate(rows):
            preceding = [x for x in values[:i] if x is not None]
            extremes = {
                "most": max(preceding, default=None),
                "least": min(preceding, default=None),
            }
            counts = {
                "rows": i,
                "later": len(rows) - 1 - i,
                "even": sum(x % 2 == 0 for x in preceding),
            }
            expected.append(
                row
                | {"previous": values[i - 1], "following": values[i + 1]}
                | extremes
                | counts
            )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, hot_keys, settings, skewed, how
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.createDataFrame(skewed, "key string, place int, value int")
    lookup_rows = [("hot", 1), ("hot", 2), ("alone", 3), (None, 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, found int").hint(
        "merge"
    )
    joined = collect_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], how).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows(
        joined, collect_rows(skewed_df.join(lookup_df, "key", how)), ignore=["task"]
    )
    assert len({row["task"] for row in joined if row["key"] == "hot"}) > 2


def test_prefilter_is_skipped_above_broadcast_row_limit(spark, hot_keys, monkeypatch):
    df, keys_df = spark.range(100), spark.range(3)
    assert skew.prefilter_by_keys(df, keys_df, ["id"]).count() == 3
    monkeypatch.setattr(skew, "_MOST_BROADCAST_ROWS", 2)
    assert skew.prefilter_by_keys(df, keys_df, ["id"]) is df


def test_lookup_is_broadcast_only_within_size_limit(
    spark, hot_keys, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for limit, is_broadcast in (100, True), (10, False):
        monkeypatch.setattr(skew, "_MOST_BROADCAST_BYTES", limit)
        skew.join_lookup(spark.range(100), spark.range(3), ["id"]).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_connected_components_span_arrow_batches_and_high_degree_nodes(
    spark, hot_keys, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 140)],
        (200, 201),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in sorted(edges)], "node bigint, lower bigint"
    )
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | dict.fromkeys([*range(101, 140), 150], 100)
        | {201: 200}
    )
    assert sorted(map(tuple, find_component_roots(edges_df).collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        documents.indexed_page_stream,
        feeds.landed_snapshots,
        filings.merge_meta,
        retrieval.knn_exact,
        retrieval.knn_fresh,
        revisions.changed_chunks,
        revisions.news_revisions,
        symbols.news_around_filings,
    ],
)
def test_hot_key_splitting_preserves_query_results(spark, handmade, request, query):
    expected = collect_rows(query(spark, handmade.folder))
    request.getfixturevalue("hot_keys")
    assert_same_rows(collect_rows(query(spark, handmade.folder)), expected)


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark, settings, tmp_path):
    settings({"spark.sql.files.openCostInBytes": "1k"})
    for n_files in (1, 4):
        spark.range(50_000, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{n_files}"
        )
    one_row_group_df, four_files_df = (
        spark.read.parquet(f"{tmp_path}/{n_files}") for n_files in (1, 4)
    )
    assert (
        repartition_small_scan(one_row_group_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 4
    )
    assert repartition_small_scan(four_files_df) is four_files_df
