"""Tests for the output tables of index maintenance jobs, including their reuse as job inputs."""

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, write_rows
from tickerloom.jobs import search_index
from tickerloom.sources.store import read_output


def _collect_ids(df) -> list[str]:
    return sorted(row.id for row in df.select("id").collect())


def test_strict_load_writes_nothing_on_conflict(spark, handmade, tmp_path):
    def load_records(*keys: str) -> tuple[list[str], list[str]]:
        template = next(iter(brute_force.index(handmade).values()))
        rows = [template | {"id": key, "seq": n} for n, key in enumerate(keys)]
        uploads_path = write_rows(
            tmp_path / f"{''.join(keys)}.parquet", "index_records", rows
        )
        conflicts_df = search_index.load_index_strictly(
            spark, uploads_path, f"{tmp_path}/out"
        )
        return _collect_ids(conflicts_df), _collect_ids(
            search_index.read_index(spark, f"{tmp_path}/out/index")
        )

    assert load_records("a", "b", "a") == (["a"], [])
    assert load_records("a", "b") == ([], ["a", "b"])
    assert load_records("c", "b") == (["b"], ["a", "b"])


def test_compaction_reports_removed_records_and_is_idempotent(
    spark, handmade, tmp_path
):
    first_run_df = search_index.compact_index(
        spark, handmade.path("index_records"), str(tmp_path)
    )
    removed_ids = _collect_ids(read_output(spark, f"{tmp_path}/removed"))
    assert removed_ids and sorted(removed_ids + _collect_ids(first_run_df)) == sorted(
        brute_force.index(handmade)
    )
    second_run_df = search_index.compact_index(
        spark, f"{tmp_path}/index", str(tmp_path)
    )
    assert_same_rows(collect_rows(second_run_df), collect_rows(first_run_df))
    assert read_output(spark, f"{tmp_path}/removed").isEmpty()


def test_in_place_rewrite_removes_expired_records(spark, handmade, tmp_path):
    search_index.expire_index(
        spark, handmade.path("index_records"), str(tmp_path), hours=10**6
    )
    expiry_df = search_index.expire_index(spark, f"{tmp_path}/index", str(tmp_path))
    assert (
        _collect_ids(read_output(spark, f"{tmp_path}/removed"))
        == _collect_ids(expiry_df.filter("expired"))
        != []
    )
    assert _collect_ids(
        search_index.read_index(spark, f"{tmp_path}/index")
    ) == _collect_ids(expiry_df.filter("NOT expired"))
