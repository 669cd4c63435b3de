"""A streaming source that replays recorded polls, with separate offsets and partitions for each feed.

An offset stores the last ``poll_id`` consumed from each feed, so one feed's recording may lag behind another's, and a
poll that is recorded again in a later batch is not emitted twice. Planning reads the feed URL and ID of each new poll
once and caches the ID ranges per file. Only tasks read the response bodies.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import POLLS_SCHEMA
from tickerloom.sources.arrow_files import resolve_arrow_path, list_visible_files
from tickerloom.sources.folders import Folder

_POLLS_PER_BATCH = 256


@dataclass
class _PollRangePartition(InputPartition):
    """An inclusive ``poll_id`` range for one feed in one file."""

    feed: str
    path: str
    first: int
    last: int


class _FeedReader(DataSourceStreamReader):
    def __init__(
        self,
        schema: pa.Schema,
        location: str,
        positions: dict[str, int],
        max_files: int | None,
    ):
        self._schema = schema
        self._location = location
        self._positions = positions
        self._max_files = max_files
        self._stretches: dict[str, list[_PollRangePartition]] = {}

    def _file(self, path: str) -> ds.Dataset:
        return ds.dataset(
            path, self._schema, "parquet", resolve_arrow_path(self._location)[0]
        )

    def _recorded(self) -> list[_PollRangePartition]:
        paths = [file.path for file in list_visible_files(self._location).values()]
        for path in set(paths) - self._stretches.keys():
            polls = self._file(path).to_table(["feed_url", "poll_id"]).drop_null()
            ranges = (
                polls.group_by("feed_url")
                .aggregate([("poll_id", "min"), ("poll_id", "max")])
                .to_pydict()
            )
            self._stretches[path] = [
                _PollRangePartition(feed, path, *bounds)
                for feed, *bounds in zip(*ranges.values())
            ]
        return sorted(
            (poll_range for path in paths for poll_range in self._stretches[path]),
            key=lambda poll_range: poll_range.last,
        )

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        pending_offsets = {}
        for poll_range in self._recorded():
            if poll_range.last > self._positions.get(
                poll_range.feed, poll_range.first - 1
            ):
                pending_offsets.setdefault(poll_range.feed, []).append(poll_range.last)
        self._positions = self._positions | {
            feed: offsets[: self._max_files][-1]
            for feed, offsets in pending_offsets.items()
        }
        return self._positions

    def partitions(self, start: dict, end: dict) -> list[_PollRangePartition]:
        batch_partitions = []
        for poll_range in self._recorded():
            first_id = (
                max(poll_range.first, start[poll_range.feed] + 1)
                if poll_range.feed in start
                else poll_range.first
            )
            if poll_range.feed in end and first_id <= (
                last_id := min(poll_range.last, end[poll_range.feed])
            ):
                batch_partitions.append(
                    _PollRangePartition(
                        poll_range.feed, poll_range.path, first_id, last_id
                    )
                )
        return batch_partitions

    def read(self, partition: _PollRangePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            poll_id = ds.field("poll_id")
            feed = ds.field("feed_url")
            in_partition = (
                (feed == partition.feed)
                & (poll_id >= partition.first)
                & (poll_id <= partition.last)
            )
            yield from self._file(partition.path).to_batches(
                filter=in_partition, batch_size=_POLLS_PER_BATCH
            )


class FeedSource(DataSource):
    """Streaming data source used by ``read_poll_stream``."""

    @classmethod
    def name(cls) -> str:
        return "tickerloom_feeds"

    def schema(self) -> str:
        return POLLS_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FeedReader(
            to_arrow_schema(schema), **json.loads(self.options["settings"])
        )


def read_poll_stream(
    spark: SparkSession, location: str, offset: str, max_files: int | None = None
) -> DataFrame:
    """Stream polls from a Parquet file or growing directory, up to ``max_files`` files' worth per feed and batch.

    Spark does not give a Python source its resume position, so pass the checkpointed ``offset``.
    """
    if not (folder := Folder(spark, location)).exists():
        raise FileNotFoundError(f"There is no input at {location}.")
    spark.dataSource.register(FeedSource)
    settings = {
        "location": folder.full_path(),
        "positions": json.loads(offset),
        "max_files": max_files,
    }
    return spark.readStream.format(FeedSource.name()).load(
        settings=json.dumps(settings)
    )
