"""Output tables commit each batch exactly once, upsert by key and never modify existing data files."""

import re
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tickerloom.jobs.maintenance import compact_output
from tickerloom.session import get_checkpoint_dir, work_folder
from tickerloom.sources import store
from tickerloom.sources.store import (
    BatchTable,
    KeyedTable,
    publish_snapshot,
    read_output,
)

CHUNKS_SCHEMA = "article string, chunk int"


def _collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_replayed_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(2), 0)
    assert _collect_sorted(table.write(spark.range(9), 0)) == [(0,), (1,)]
    table.write(spark.range(5, 6))
    assert _collect_sorted(table.read()) == [(0,), (1,), (5,)]
    assert _collect_sorted(table.read(before=1)) == [(0,), (1,)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.write(spark.range(9), 0)


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    publish_snapshot(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        publish_snapshot(
            spark.range(8).filter(
                F.assert_true(F.col("id") < 7, "made-up failure").isNull()
            ),
            str(tmp_path),
        )
    assert _collect_sorted(read_output(spark, str(tmp_path))) == [(0,), (1,)]
    assert spark.read.parquet(str(tmp_path)).count() == 2
    publish_snapshot(spark.range(1), str(tmp_path))
    assert _collect_sorted(read_output(spark, str(tmp_path))) == [(0,)]


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), CHUNKS_SCHEMA, ["article"], live_column="chunk"
    )
    for rows in [("a", 0), ("a", 1), ("b", 0), ("c", 0)], [("a", 0), ("b", None)]:
        table.write(spark.createDataFrame(rows, CHUNKS_SCHEMA))
    assert _collect_sorted(table.read()) == [("a", 0), ("c", 0)]

    reopened = KeyedTable.open(spark, str(tmp_path))
    reopened.compact()
    assert all("_compacted" in name for name in reopened.read().inputFiles())
    reopened.write(spark.createDataFrame([("c", 7)], CHUNKS_SCHEMA))
    assert _collect_sorted(reopened.read()) == [("a", 0), ("c", 7)]
    assert _collect_sorted(reopened.read(before=1)) == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("c", 0),
    ]
    lookup_keys_df = spark.createDataFrame(
        [("b", 1), ("b", 2), ("x", 1)], CHUNKS_SCHEMA
    )
    assert _collect_sorted(reopened.lookup(lookup_keys_df)) == [("b", None)]


def _create_hashed_key_df(spark, start: int, stop: int, value_offset: int):
    return spark.range(start, stop).selectExpr(
        "md5(string(id)) AS key", f"id + {value_offset}L AS value"
    )


def _get_store_scan_plan(df, capsys) -> list[str]:
    """Return the lines of a lookup's physical plan from the root through the stored table's file scan."""
    df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    return plan_lines[
        : 1 + next(i for i, line in enumerate(plan_lines) if "FileScan" in line)
    ]


def test_lookup_avoids_shuffling_stored_rows_and_prunes_buckets_for_few_keys(
    spark, settings, tmp_path, capsys
):
    settings({store.BUCKETS_CONF: "16", "spark.sql.maxMetadataStringLength": "1000"})
    table = KeyedTable(
        spark, f"{tmp_path}/it's 100% odd", "key string, value bigint", ["key"]
    )
    table.write(_create_hashed_key_df(spark, 0, 100_000, 0))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.write(_create_hashed_key_df(spark, 95_000, 105_000, 1))
    assert (
        original_mtimes.items()
        <= {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
        }.items()
    )

    large_lookup_df = table.lookup(_create_hashed_key_df(spark, 90_000, 100_000, 0))
    assert _collect_sorted(large_lookup_df) == _collect_sorted(
        _create_hashed_key_df(spark, 90_000, 95_000, 0).union(
            _create_hashed_key_df(spark, 95_000, 100_000, 1)
        )
    )
    joined_df = table.joined(
        _create_hashed_key_df(spark, 90_000, 100_000, 0).drop("value"), "value"
    )
    assert _collect_sorted(joined_df) == _collect_sorted(large_lookup_df)
    for df in large_lookup_df, joined_df, table.read():
        *parent_nodes, scan = _get_store_scan_plan(df, capsys)
        assert "Bucketed: true" in scan and not any(
            "Exchange" in node for node in parent_nodes
        )
    small_lookup_df = table.lookup(
        _create_hashed_key_df(spark, 7, 9, 0).unionByName(
            spark.sql("SELECT null AS key"), True
        )
    )
    assert _collect_sorted(small_lookup_df) == _collect_sorted(
        _create_hashed_key_df(spark, 7, 9, 0)
    )
    assert re.search(
        "SelectedBucketsCount: [12] out of 16",
        _get_store_scan_plan(small_lookup_df, capsys)[-1],
    )


def test_improvements_pushes_down_lower_bound_on_ordering_column(
    spark, settings, tmp_path, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = KeyedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    table.write(_create_hashed_key_df(spark, 0, 3000, 0))
    incoming_df = _create_hashed_key_df(spark, 2000, 2500, 0).union(
        _create_hashed_key_df(spark, 2500, 4000, 1)
    )
    upserts_df = table.improvements(incoming_df, ["value"])
    upserts_df.explain()
    assert "GreaterThanOrEqual(value,2000)" in capsys.readouterr().out
    assert _collect_sorted(upserts_df) == _collect_sorted(
        _create_hashed_key_df(spark, 2500, 4000, 1)
    )
    assert table.improvements(incoming_df.limit(0), ["value"]).isEmpty()


def test_compact_output_compacts_only_fragmented_tables(spark, tmp_path):
    fragmented, single_batch = (
        KeyedTable(spark, f"{tmp_path}/{name}", "key bigint, value int", ["key"])
        for name in "ab"
    )
    for batch_id in range(4):
        fragmented.write(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "int(id) AS key", f"{batch_id} AS value"
            ),
            batch_id,
        )
    single_batch.write(fragmented.read())
    assert [
        path[-2:] for path in compact_output(spark, str(tmp_path), least_pieces=3)
    ] == ["/a"]
    assert fragmented.n_pieces() == 1 and _collect_sorted(
        fragmented.read()
    ) == _collect_sorted(single_batch.read())
    fragmented.write(spark.createDataFrame([(2, 9)], fragmented.schema))
    assert _collect_sorted(fragmented.lookup(spark.range(1, 3).toDF("key"))) == [
        (1, 1),
        (2, 9),
    ]
    assert _collect_sorted(
        fragmented.lookup(spark.range(1, 3).toDF("key"), before=2)
    ) == [(1, 1), (2, 1)]


def test_compacted_table_remains_usable_without_original_batches(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/whole", CHUNKS_SCHEMA, ["article"])
    for row in ("a", 0), ("b", 0):
        table.write(spark.createDataFrame([row], CHUNKS_SCHEMA))
    table.compact()
    shutil.copytree(tmp_path / "whole" / "_compacted", tmp_path / "kept" / "_compacted")
    shutil.copy(tmp_path / "whole" / "_table.json", tmp_path / "kept")
    compacted_copy = KeyedTable.open(spark, f"{tmp_path}/kept")
    compacted_copy.write(spark.createDataFrame([("a", 1)], CHUNKS_SCHEMA))
    assert _collect_sorted(compacted_copy.read()) == [("a", 1), ("b", 0)]


def test_reopening_table_with_different_definition_raises(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), CHUNKS_SCHEMA, ["article"])
    with pytest.raises(ValueError, match="another schema or key"):
        KeyedTable(spark, str(tmp_path), CHUNKS_SCHEMA, ["chunk"])


def _mock_cluster_session(conf: dict[str, str]):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert work_folder(configured_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_cluster_session({}))
