"""Helpers for reading and writing test tables and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tickerloom import schemas
from tickerloom.models.embedding import OFFLINE_EMBEDDER
from tickerloom.sources.store import BatchTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows to Parquet using the named input table's schema. Missing columns are null."""
    columns = [
        column.split() for column in schemas.TABLE_SCHEMAS[table_name].split(", ")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to dicts with timezone-naive UTC timestamps."""
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


class Tables:
    """A directory of Parquet input tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = cache(self._read)

    @classmethod
    def write(cls, folder: Path, rows_by_table: dict[str, list[dict]]) -> "Tables":
        """Write all input tables. Tables missing from `rows_by_table` are written empty."""
        for table_name in schemas.TABLE_SCHEMAS:
            write_rows(
                folder / f"{table_name}.parquet",
                table_name,
                rows_by_table.get(table_name, []),
            )
        return cls(str(folder))

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str) -> list[dict]:
        """Read a table's rows, sorted by its first column."""
        return sorted(
            _arrow_to_dicts(pq.read_table(self.path(table_name))),
            key=lambda row: next(iter(row.values())),
        )

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def load_generated_tables(dataset_name: str) -> Tables:
    """Return the generated tables in the named subdirectory of TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], dataset_name))


def collect_rows(df: DataFrame, json_columns: Iterable[str] = ()) -> list[dict]:
    """Collect rows as dicts, parsing `json_columns` so that comparisons ignore JSON formatting."""
    rows = _arrow_to_dicts(df.toArrow())
    return [
        row | {name: row[name] and json.loads(row[name]) for name in json_columns}
        for row in rows
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(item)) for key, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(
    actual: list[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that rows match in any order, counting duplicates. Reject an empty `expected` to avoid a vacuous pass."""

    def count_occurrences(rows: Iterable[dict]) -> Counter:
        return Counter(
            _to_hashable(
                {name: value for name, value in row.items() if name not in ignore}
            )
            for row in rows
        )

    actual_counts = count_occurrences(actual)
    expected_counts = count_occurrences(expected)
    assert expected_counts, "no rows are expected"
    unexpected, missing = [
        [str(sorted(row))[:700] for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    ]
    assert not (unexpected or missing), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_embedded(rows: list[dict], text_column: str = "content") -> None:
    """Assert that each vector has unit norm and matches the result of embedding its text individually.

    Text with no alphanumeric characters must have a zero vector instead.
    """
    for row in rows:
        text, vector = row[text_column] or "", np.array(row["vector"], np.float32)
        assert vector.shape == (schemas.DIMENSIONS,)
        if any(char.isalnum() for char in text):
            assert abs(np.linalg.norm(vector) - 1) < 1e-3
            assert (vector == OFFLINE_EMBEDDER([text])[0]).all()
        else:
            assert not vector.any()


def assert_store(
    rows: list[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that rows match the expected chunks and have correct embeddings and unique IDs."""
    assert_same_rows(rows, expected, ignore=["id", "vector", *ignore])
    assert_embedded(rows)
    assert len({row["id"] for row in rows}) == len(rows)


def pick_fields(row: dict, *names: str) -> dict:
    """Select the named fields from a row, using None for missing fields."""
    return {name: row.get(name) for name in names}


def grouped(rows: Iterable[dict], *columns: str) -> dict:
    """Group rows by the given columns, preserving input order. Multiple columns produce tuple keys."""
    groups = {}
    for row in rows:
        groups.setdefault(
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[column] for column in columns)
            ),
            [],
        ).append(row)
    return groups


def crash_after_first_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make every job fail right after it has committed the first table of a batch."""
    original_write = BatchTable.write

    def write_then_fail(table, rows, batch_id=None):
        original_write(table, rows, batch_id)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(BatchTable, "write", write_then_fail)


def validate_hits(
    hits: list[dict], id_column: str, true_scores: dict[str, float]
) -> list[bool]:
    """Validate hit count, ranking and scores, then return whether each hit meets the ground-truth top-3 cutoff."""
    top_scores = list(true_scores.values())[:3]
    hits = sorted(hits, key=lambda hit: (-hit["score"], hit[id_column]))
    assert [hit["hit_rank"] for hit in hits] == list(range(1, len(top_scores) + 1))
    assert len(grouped(hits, id_column)) == len(hits)
    assert [hit["score"] for hit in hits] == pytest.approx(
        [true_scores[hit[id_column]] for hit in hits], abs=1e-5
    )
    return [hit["score"] >= top_scores[-1] for hit in hits]


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle bytes written by the local Spark session."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()
