"""Tests that the bitmask-based filter audit matches applying the filters sequentially."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import Tables, assert_same_rows, collect_rows
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.filter_audit import (
    audit_filters,
    audit_text_filters,
    positional_popcount,
    flag_text_failures,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("n_words", [1, 2, 3, 4, 1000, 20_001])
def test_positional_popcount_counts_each_bit_per_group(n_words):
    rng = np.random.default_rng(n_words)
    groups = rng.geometric(0.3, n_words)
    bitmasks = rng.integers(0, 2**32, n_words)
    unique_groups, counts = positional_popcount(groups, bitmasks)
    assert unique_groups.tolist() == sorted(set(groups.tolist()))
    assert counts.tolist() == [
        [(bitmasks[groups == group] >> bit & 1).sum() for bit in range(32)]
        for group in unique_groups
    ]


def test_corpus_audit_matches_reference_sql(spark, corpus):
    audit_rows = collect_rows(queries.filter_interactions(spark, corpus.folder))
    assert_same_rows(audit_rows, corpus.sql(queries_sql.FILTER_INTERACTIONS))


def test_filter_boundary_cases_match_reference_sql(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        generate_text(1, 199),
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 300_000),
        "a a b B",
        "a a a",
    ]
    texts += [
        "A" + "é" * 49,
        "A" + "😀" * 48,
        "É" * 50,
        "x y\x0bz",
        *(f"{generate_text(3, 250)} {symbol}" for symbol in "#$%&*|+"),
    ]
    docs = [
        (index, text, [None, "", "web"][index % 3]) for index, text in enumerate(texts)
    ]
    labels = [
        (index, [1, 0, None][index % 3], index % 2) for index in range(0, 40, 2)
    ] + [(5, 1, 1)]
    for name, rows, schema in ("documents", docs, DOCS_SCHEMA), (
        "labels",
        labels,
        LABELS_SCHEMA,
    ):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(
            tmp_path / f"{name}.parquet"
        )
    audit_rows = collect_rows(queries.filter_interactions(spark, str(tmp_path)))
    assert len(audit_rows) == 2 * 120 * 5
    assert_same_rows(
        audit_rows, Tables(str(tmp_path)).sql(queries_sql.FILTER_INTERACTIONS)
    )


def test_handles_duplicates_null_ids_and_column_collisions(spark, hot_keys):
    rows = [
        (2, "x", "s"),
        (2, "x", "s"),
        (None, "x", "s"),
        *[(index, "x", "s") for index in range(3, 20)],
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["A", "words", "digest", "good"], F.lit("?"))
    )
    assert {
        row["doc_id"] for row in collect_rows(flag_text_failures(docs)) if not row["E"]
    } == {2, None}
    labels_df = spark.createDataFrame(
        [(3, 0, 0), (3, 1, 0), (3, 1, 0), (None, 1, 1)], LABELS_SCHEMA
    ).withColumn("E", F.lit(1))
    first_step_rows = collect_rows(
        audit_text_filters(docs, labels_df).where("filter_order = 'EABCD' AND step = 1")
    )
    assert [
        (row["kept"], row["removed"], row["good_lost"], row["toxic_lost"])
        for row in first_step_rows
    ] == [(3, 17, 1, 0)]


def test_handles_empty_inputs(spark):
    empty_docs_df = spark.createDataFrame([], DOCS_SCHEMA)
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert audit_text_filters(empty_docs_df, empty_labels_df).isEmpty()
    assert (
        audit_text_filters(
            spark.createDataFrame([(1, None, None)], DOCS_SCHEMA), empty_labels_df
        ).count()
        == 600
    )


def test_audits_custom_filters_and_rejects_more_than_five(spark):
    failure_conditions = {
        "x": F.col("id") % 2 == 0,
        "y": F.when(F.col("id") > 0, F.col("id") % 3 == 0),
    }
    audit_rows = collect_rows(
        audit_filters(spark.range(12), failure_conditions, F.lit(None))
    )
    metrics = {
        (row["filter_order"], row["step"]): (
            row["removed"],
            row["redundant"],
            row["shapley"],
        )
        for row in audit_rows
    }
    assert metrics == {
        ("xy", 1): (6, 0, 11),
        ("xy", 2): (2, 1, 5),
        ("yx", 1): (3, 0, 5),
        ("yx", 2): (5, 1, 11),
    }
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(spark.range(1), dict.fromkeys("abcdef", F.lit(True)), F.lit(None))
