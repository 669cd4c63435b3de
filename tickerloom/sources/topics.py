"""Topics of keyed messages, backed by Kafka or by one directory per topic."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.json import as_string, parse_json, quoted
from tickerloom.functions.text import decode_utf8
from tickerloom.operators.events import decode_lines
from tickerloom.operators.ordered import with_window_columns, count_before
from tickerloom.sources.store import BatchTable
from tickerloom.streaming.runner import POSITION_BITS, StreamOptions, stream_table

PARTITIONS = 3
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"

_TRACED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, origin_id bigint, origin_index int"
_ORIGIN_COLUMNS = ["origin_id", "origin_index"]


def encode_messages(
    df: DataFrame,
    topic: str,
    origin_columns: Sequence[str],
    key: Column,
    value: Column,
    n_partitions: int = PARTITIONS,
) -> DataFrame:
    """Encode records as messages with a JSON string key, a JSON value and a partition assigned by key hash.

    ``origin_columns`` names the source record's sequence number and the index within that record. Messages with a
    null key are partitioned by a hash of those columns instead.
    """
    partition_hash = F.when(key.isNull(), F.xxhash64(*origin_columns)).otherwise(
        F.xxhash64(key)
    )
    return df.select(
        F.lit(topic).alias("topic"),
        F.pmod(partition_hash, F.lit(n_partitions)).cast("int").alias("partition"),
        quoted(key).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *[
            F.col(column).alias(name)
            for column, name in zip(origin_columns, _ORIGIN_COLUMNS)
        ],
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode each message's value with ``decode_lines`` and return its key as a string in ``message_key``."""
    key = decode_utf8(F.col("key"))
    lines_df = messages_df.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.coalesce(let(parse_json(key), as_string), key).alias("message_key"),
        decode_utf8(F.col("value")).alias("raw_line"),
    )
    return decode_lines(lines_df)


class Broker(Protocol):
    """Interface for publishing and subscribing to topics."""

    def send(self, topic: str, df: DataFrame, batch_id: int) -> None:
        """Publish one batch of messages produced by ``encode_messages``."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], options: StreamOptions
    ) -> DataFrame:
        """Read the topics as a single stream with ``MESSAGE_SCHEMA``."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores each topic as a directory of Parquet files. Every message is written exactly once."""

    path: str

    def topic(self, spark: SparkSession, name: str) -> BatchTable:
        """Return the topic's backing table."""
        return BatchTable(spark, f"{self.path}/{name}", _TRACED_MESSAGE_SCHEMA)

    def send(self, topic: str, df: DataFrame, batch_id: int) -> None:
        """Publish a batch, assigning increasing offsets in arrival order within each partition."""
        numbered_df = with_window_columns(
            df, ["partition"], _ORIGIN_COLUMNS, offset=count_before()
        )
        offset = F.col("offset") + (batch_id << POSITION_BITS)
        self.topic(df.sparkSession, topic).write(
            numbered_df.withColumn("offset", offset), batch_id
        )

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], options: StreamOptions
    ) -> DataFrame:
        """Read the topics as a single stream."""
        streams = [
            stream_table(spark, f"{self.path}/{topic}", MESSAGE_SCHEMA, options)
            for topic in topics
        ]
        return reduce(DataFrame.union, streams)


@dataclass(frozen=True)
class KafkaBroker:
    """A broker that uses Spark's Kafka connector. Delivery is at-least-once: replayed batches are sent again."""

    servers: str

    def send(self, topic: str, df: DataFrame, batch_id: int) -> None:
        """Publish a batch. Kafka only preserves order with a single producer per partition."""
        sorted_df = (
            df.repartition("partition")
            .sortWithinPartitions(*_ORIGIN_COLUMNS)
            .drop(*_ORIGIN_COLUMNS)
        )
        sorted_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], options: StreamOptions
    ) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest offsets."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        stream_df = reader.load(subscribe=",".join(topics), startingOffsets="earliest")
        return stream_df.select("topic", "partition", "offset", "key", "value")
