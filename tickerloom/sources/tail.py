"""A streaming source for text files that are still being appended to.

An offset records the bytes consumed from each file and always points just past a line feed. Partially written lines
are therefore deferred, and a replayed batch reads the same lines. Planning reads only a few kilobytes around the end
of each byte range. Tasks read the lines themselves, with large ranges split across multiple tasks.
"""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickerloom.functions.text import decode_utf8
from tickerloom.sources.arrow_files import resolve_arrow_path, list_visible_files
from tickerloom.sources.folders import Folder

_BYTES_PER_TASK = 32 << 20
_BYTES_PER_PROBE = 1 << 16


def _find_line_ends(file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Return the offset just past each line feed in a byte range."""
    return (
        start
        + 1
        + np.flatnonzero(
            np.frombuffer(file.read_at(stop - start, start), np.uint8) == ord("\n")
        )
    )


def _find_offset_after_lines(
    file: pa.NativeFile, start: int, stop: int, count: int
) -> int:
    """Return the offset after the first ``count`` lines in a range, or after the last complete line if it has fewer."""
    end = start
    for offset in range(start, stop, _BYTES_PER_PROBE):
        line_ends = _find_line_ends(file, offset, min(offset + _BYTES_PER_PROBE, stop))[
            :count
        ]
        end = int(line_ends.max(initial=end))
        count = count - len(line_ends)
        if not count:
            break
    return end


def cut(
    file: pa.NativeFile,
    start: int,
    size: int,
    max_bytes: int,
    max_lines: int | None = None,
) -> int:
    """Return the end offset of the complete lines from ``start`` that fit within both limits.

    If the first line exceeds ``max_bytes``, return the end of that line.
    """
    stop = min(start + max_bytes, size)
    if (
        max_lines
        and (end := _find_offset_after_lines(file, start, stop, max_lines)) > start
    ):
        return end
    for offset in range(stop, start, -_BYTES_PER_PROBE):
        if len(
            line_ends := _find_line_ends(
                file, max(offset - _BYTES_PER_PROBE, start), offset
            )
        ):
            return int(line_ends[-1])
    return _find_offset_after_lines(file, start, size, 1)


@dataclass
class _ByteRangePartition(InputPartition):
    feed: str
    name: str
    start: int
    end: int


class _TailReader(DataSourceStreamReader):
    def __init__(
        self,
        folders: dict[str, str],
        positions: dict,
        max_bytes: int,
        max_lines: int | None,
    ):
        self._folders = folders
        self._positions = positions
        self._limits = (max_bytes, max_lines)

    def _open(self, feed: str, name: str) -> pa.NativeFile:
        filesystem, root = resolve_arrow_path(self._folders[feed])
        return filesystem.open_input_file(f"{root}/{name}" if name else root)

    def _advanced(self, feed: str, name: str, size: int) -> int:
        start = self._positions.get(feed, {}).get(name, 0)
        if size < start:
            raise OSError(
                f"{name} has shrunk to {size:,} bytes after {start:,} were read. Files may only grow."
            )
        if size == start:
            return start
        with self._open(feed, name) as file:
            return cut(file, start, size, *self._limits)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        with ThreadPoolExecutor() as pool:
            for feed, folder in self._folders.items():
                sizes = {
                    name: file.size
                    for name, file in sorted(list_visible_files(folder).items())
                }
                end_offsets = pool.map(
                    self._advanced, [feed] * len(sizes), sizes, sizes.values()
                )
                self._positions = self._positions | {
                    feed: dict(zip(sizes, end_offsets))
                }
        return self._positions

    def partitions(self, start: dict, end: dict) -> list[_ByteRangePartition]:
        ranges = []
        for feed, name, stop in (
            (feed, *position) for feed in end for position in end[feed].items()
        ):
            splits = [start.get(feed, {}).get(name, 0)]
            while stop - splits[-1] > _BYTES_PER_TASK:
                with self._open(feed, name) as file:
                    splits.append(cut(file, splits[-1], stop, _BYTES_PER_TASK))
            ranges += [
                _ByteRangePartition(feed, name, *span)
                for span in pairwise([*splits, stop])
                if span[0] < span[1]
            ]
        return ranges

    def read(self, partition: _ByteRangePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with self._open(partition.feed, partition.name) as file:
            lines = file.read_at(
                partition.end - partition.start, partition.start
            ).split(b"\n")[:-1]
        offsets = partition.start + np.cumsum([0, *(len(line) + 1 for line in lines)])
        if offsets[-1] != partition.end:
            raise OSError(
                f"{partition.name} was rewritten while it was read. Files may only grow."
            )
        metadata = {
            "feed": pa.repeat(partition.feed, len(lines)),
            "file_name": pa.repeat(partition.name, len(lines)),
        }
        yield pa.record_batch(
            metadata
            | {"byte_offset": offsets[:-1], "line": pa.array(lines, pa.binary())}
        )


class TailSource(DataSource):
    """The Python data source used by ``tail_lines``."""

    @classmethod
    def name(cls) -> str:
        return "tickerloom_tail"

    def schema(self) -> str:
        return "feed string, file_name string, byte_offset bigint, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TailReader(**json.loads(self.options["settings"]))


def tail_lines(
    spark: SparkSession,
    folders: dict[str, str],
    offset: str,
    max_bytes: int,
    max_lines: int | None = None,
) -> DataFrame:
    """Stream each complete ``line`` from each feed's directory, with ``feed``, ``file_name`` and ``byte_offset``.

    Limits apply per file and batch. Enforcing them requires the resume position, which Spark does not give to Python
    sources, so pass the checkpoint's ``offset``. Deleted files are dropped from the tracked offsets.
    """
    if missing_folders := [
        folder for folder in folders.values() if not Folder(spark, folder).exists()
    ]:
        raise FileNotFoundError(f"There is no input at {missing_folders[0]}.")
    spark.dataSource.register(TailSource)
    paths = {
        feed: Folder(spark, folder).full_path() for feed, folder in folders.items()
    }
    settings = {
        "folders": paths,
        "positions": json.loads(offset),
        "max_bytes": max_bytes,
        "max_lines": max_lines,
    }
    lines_df = spark.readStream.format(TailSource.name()).load(
        settings=json.dumps(settings)
    )
    return lines_df.withColumn("line", decode_utf8(F.col("line")))
