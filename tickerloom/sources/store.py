"""Directory-based output tables with exactly-once batch writes.

Each batch is written to a staging directory and then renamed to ``batch=N``, so commits are atomic and replaying
a committed batch is a no-op. Files are never modified or deleted. Like streaming checkpoints, this requires a
file system with atomic renames.
"""

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerloom.operators.rows import get_time_bounds
from tickerloom.sources.folders import Folder, generate_staging_name
from tickerloom.streaming.inspection import inspected_write

# Bucket count for new keyed tables, one per core by default. Aim for a few gigabytes per bucket at full size.
BUCKETS_CONF = "spark.tickerloom.buckets"
KEY_HASH = "key_hash"

_DEFINITION_FILE = "_table.json"
_METRICS_FILE = "_metrics.json"
# Lookup keys become an IN filter for bucket pruning. Above this many keys per bucket, almost nothing is pruned.
_LISTED_KEYS_PER_BUCKET = 3


class BatchTable:
    """An append-only table of numbered batches, readable by any Parquet or text reader.

    ``metrics`` are named aggregates that are observed while a batch is written, and committed with it.
    """

    _LABEL = "batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        metrics: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._metrics = [metric.alias(name) for name, metric in (metrics or {}).items()]
        self._folder = Folder(spark, path)

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs. Streams pass their batch ID as ``before`` so that replays see the same history."""
        return [
            batch_id
            for batch_id in self._folder.numbered(self._LABEL)
            if before is None or batch_id < before
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._folder.has(f"{self._LABEL}={batch_id}")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit ``df`` as the given or next batch, unless it already exists, and return the stored batch."""
        if missing_columns := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"The rows for {self.path} lack the columns {sorted(missing_columns)}."
            )
        if batch_id is None:
            batch_id = self.next_batch()
        elif self.has(batch_id + 1):
            raise ValueError(
                f"{self.path} is past batch {batch_id}. Was the stream's checkpoint removed?"
            )
        if not self.has(batch_id):
            staging_name = generate_staging_name()
            observation = Observation()
            with inspected_write(df, self.path.rpartition("/")[2]) as df:
                self._save(
                    df.observe(observation, *self._metrics) if self._metrics else df,
                    staging_name,
                )
            if self._metrics:
                Folder(self.spark, f"{self.path}/{staging_name}").write_json(
                    _METRICS_FILE, observation.get
                )
            self._folder.rename(staging_name, f"{self._LABEL}={batch_id}")
        return self._scan([batch_id])

    def metrics(self, batch_id: int) -> dict:
        """Return the metric values recorded for a committed batch."""
        return self._folder.read_json(f"{self._LABEL}={batch_id}/{_METRICS_FILE}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the committed batches."""
        return self._scan(self.batches(before))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch replaces the previous one."""
        return self._scan(self.batches(before)[-1:])

    def _save(self, df: DataFrame, name: str) -> None:
        writer = df.to(self.schema).write.format(self._file_format)
        writer.save(f"{self.path}/{name}", partitionBy=self._partition_by or None)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(self._LABEL, LongType())])
        reader = self.spark.read.format(self._file_format).schema(schema)
        paths = [f"{self.path}/{self._LABEL}={batch_id}" for batch_id in batch_ids]
        return (
            reader.load(paths, basePath=self.path)
            if paths
            else reader.load([]).limit(0)
        ).drop(self._LABEL)


class _BucketedTable(BatchTable):
    """A batch table that is bucketed and sorted by a hash of the ``bucket_by`` columns."""

    def __init__(self, *args, bucket_by: Sequence[str], n_buckets: int, **settings):
        super().__init__(*args, **settings)
        self.bucket_by = list(bucket_by)
        self.n_buckets = n_buckets

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets. Wide columns added afterwards are never shuffled."""
        return df.withColumn(KEY_HASH, self._key_hash()).repartition(
            self.n_buckets, KEY_HASH
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *[F.col(name).cast(self.schema[name].dataType) for name in self.bucket_by]
        )

    def _save(self, df: DataFrame, name: str) -> None:
        output_df = df.to(StructType([*self.schema, StructField(KEY_HASH, LongType())]))
        table = f"t{uuid.uuid4().hex}"
        writer = output_df.write.bucketBy(self.n_buckets, KEY_HASH).sortBy(KEY_HASH)
        writer.saveAsTable(table, "parquet", path=f"{self._folder.full_path()}/{name}")
        # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
        df.sparkSession.sql(f"DROP TABLE {table}")


class KeyedTable(_BucketedTable):
    """A table with upsert semantics: writing a key replaces all of its rows from earlier batches.

    A key may have multiple rows, such as the chunks of an article. A row with a null ``live_column`` is a
    tombstone: it supersedes the key's older rows and is itself excluded from ``read``.

    Batches are partitions of one Spark table, bucketed by a hash of the key or its ``bucket_by`` subset.
    Reads and lookups therefore never shuffle stored rows, and writes never touch earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        *,
        live_column: str | None = None,
        bucket_by: Sequence[str] | None = None,
        metrics: Mapping[str, Column] | None = None,
    ):
        n_buckets = int(
            spark.conf.get(BUCKETS_CONF, None) or spark.sparkContext.defaultParallelism
        )
        super().__init__(
            spark,
            path,
            schema,
            bucket_by=bucket_by or key,
            n_buckets=n_buckets,
            metrics=metrics,
        )
        self.key = list(key)
        self._live_column = live_column
        spec = dict(
            schema=self.schema.jsonValue(),
            key=self.key,
            live_column=live_column,
            bucket_by=self.bucket_by,
        )
        if not self._folder.has(_DEFINITION_FILE):
            self._folder.write_json(
                _DEFINITION_FILE,
                spec | {"n_buckets": n_buckets, "identity": uuid.uuid4().hex},
            )
        definition = self._folder.read_json(_DEFINITION_FILE)
        if definition | spec != definition:
            raise ValueError(f"{path} holds a table with another schema or key.")
        self.n_buckets = definition["n_buckets"]
        self._identity = definition["identity"]
        bucket_spec = {"bucket_by": self.bucket_by, "n_buckets": self.n_buckets}
        self._compacted = _BucketedTable(
            spark, f"{path}/_compacted", self.schema, **bucket_spec
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table exists at the path."""
        return Folder(spark, path).has(_DEFINITION_FILE)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table from its stored definition."""
        definition = Folder(spark, path).read_json(_DEFINITION_FILE)
        settings = {name: definition.get(name) for name in ("live_column", "bucket_by")}
        return cls(
            spark,
            path,
            StructType.fromJson(definition["schema"]),
            definition["key"],
            **settings,
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, even if that batch expired after compaction."""
        return max(super().next_batch(), self._compacted.next_batch())

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit ``df`` as the given or next batch, skipping the repartition if ``by_bucket`` was already applied."""
        return super().write(
            df if KEY_HASH in df.columns else self.by_bucket(df), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows for every key, excluding tombstones."""
        segments = self._pieces(before)
        if len(segments) > 1:
            return self._live(self._current(segments).select(self.schema.names))
        return self._live(
            next((table._scan([batch_id]) for table, batch_id in segments), None)
            or self._scan([])
        )

    def read_where(self, condition: Column, before: int | None = None) -> DataFrame:
        """Read the current rows matching ``condition``, using it to prune the scans."""
        candidate_keys_df = (
            self._versions(self._pieces(before)).filter(condition).select(self.key)
        )
        return self._live(self.lookup(candidate_keys_df, before)).filter(condition)

    def lookup(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        *,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, including tombstones, that match the key columns present in ``lookup_df``.

        Those columns must include ``bucket_by``. ``within`` filters the scan; if a row satisfies it, all later
        versions of the same key must too.
        """
        if not (segments := self._pieces(before)):
            return self._scan([])
        keys = lookup_df.select(
            [name for name in self.key if name in lookup_df.columns]
        ).dropna()
        versions_df = self._versions(segments).filter(
            F.lit(True) if within is None else within
        )
        # Timestamps and article IDs increase across batches, so a range filter lets Spark skip older files.
        for name, dtype in keys.dtypes:
            if dtype in ("timestamp", "bigint"):
                bounds = (
                    get_time_bounds(keys, name)
                    if dtype == "timestamp"
                    else keys.agg(F.min(name), F.max(name)).first()
                )
                versions_df = versions_df.filter(F.col(name).between(*bounds))
        by_hash_df = keys.groupBy(self._key_hash().alias(KEY_HASH)).agg(
            F.collect_set(F.struct("*")).alias("_wanted")
        )
        max_hashes = _LISTED_KEYS_PER_BUCKET * self.n_buckets
        if (
            len(hashes := by_hash_df.select(KEY_HASH).take(max_hashes + 1))
            <= max_hashes
        ):
            versions_df = versions_df.filter(
                f"{KEY_HASH} IN ({', '.join(f'{h}L' for (h,) in hashes) or 'NULL'})"
            )
        # Spark only avoids shuffling the bucketed side when the bucket column is the sole join key.
        joined_df = versions_df.join(by_hash_df.hint("shuffle_hash"), KEY_HASH)
        matched_df = joined_df.filter(
            F.array_contains("_wanted", F.struct(*keys.columns))
        )
        latest_batch = F.max("batch").over(Window.partitionBy(KEY_HASH, *self.key))
        return (
            matched_df.withColumn("_newest", latest_batch)
            .filter("batch = _newest")
            .select(self.schema.names)
        )

    def joined(self, df: DataFrame, *columns: str) -> DataFrame:
        """Inner join a large ``df`` with unique keys to ``columns`` of the current rows, shuffling only ``df``."""
        stored_df = self._current(self._pieces(None)).select(
            KEY_HASH, F.struct(*self.key).alias("_key"), *columns
        )
        joined_df = stored_df.join(self.by_bucket(df).hint("shuffle_hash"), KEY_HASH)
        return joined_df.filter(
            F.array_contains(F.array("_key"), F.struct(*self.key))
        ).select(*df.columns, *columns)

    def improvements(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        before: int | None = None,
        *,
        lowest_wins: bool = False,
    ) -> DataFrame:
        """Return rows with a new key or higher ``order_by`` values than the stored ones (lower if ``lowest_wins``).

        ``df`` must have one row per key. When the highest sequence number takes precedence, a batch that arrives
        in order skips every stored file based on its statistics.
        """
        if not self._pieces(before):
            return df
        incoming = F.struct(*order_by)
        existing = F.col("_held")
        scan_filter = None
        if not lowest_wins and self.schema[order_by[0]].dataType == LongType():
            scan_filter = F.col(order_by[0]) >= df.agg(F.min(order_by[0])).first()[0]
        stored_df = (
            self.lookup(df, before, within=scan_filter)
            .select(*self.key, incoming.alias("_held"))
            .distinct()
        )
        should_update = incoming < existing if lowest_wins else incoming > existing
        return (
            df.join(stored_df, self.key, "left")
            .filter(existing.isNull() | should_update)
            .drop("_held")
        )

    def n_pieces(self) -> int:
        """Return the number of directories a read must scan."""
        return len(self._pieces(None))

    def compact(self) -> None:
        """Snapshot the current rows so that readers can skip all existing batches. Safe while a stream is writing."""
        if len(segments := self._pieces(None)) > 1:
            self._compacted.write(self._current(segments), segments[-1][1])

    def _pieces(self, before: int | None) -> list[tuple[BatchTable, int]]:
        """List the segments to read: the latest compacted snapshot, if any, and all later batches."""
        compacted_ids = self._compacted.batches(before)[-1:]
        deltas = [
            (self, batch_id)
            for batch_id in self.batches(before)
            if batch_id > max(compacted_ids, default=-1)
        ]
        return [(self._compacted, batch_id) for batch_id in compacted_ids] + deltas

    def _versions(self, segments: list[tuple[BatchTable, int]]) -> DataFrame:
        """Read all row versions in the segments through the session catalog, which holds the bucketing metadata."""
        path = self._folder.full_path()
        name = f"tickerloom_{hashlib.sha256(f'{self._identity} {path}'.encode()).hexdigest()[:32]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}, {KEY_HASH} bigint)
            USING parquet PARTITIONED BY (compacted int, batch bigint)
            CLUSTERED BY ({KEY_HASH}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
        )
        subdirs = {
            f"compacted = {int(table is not self)}, batch = {batch}": f"{table.path[len(self.path) :]}/batch={batch}"
            for table, batch in segments
        }
        if not segments:
            return self.spark.table(name).limit(0)
        partitions = " ".join(
            f"PARTITION ({spec}) LOCATION '{location}{subdir}'"
            for spec, subdir in subdirs.items()
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        (first_table, first_id), (_, last_id) = segments[0], segments[-1]
        is_compacted = f"int(batch = {first_id} AND {first_table is not self})"
        return self.spark.table(name).filter(
            f"batch BETWEEN {first_id} AND {last_id} AND compacted = {is_compacted}"
        )

    def _current(self, segments: list[tuple[BatchTable, int]]) -> DataFrame:
        """Return the latest rows for each key.

        A hash join against the keys written after the oldest segment avoids sorting wide rows.
        """
        versions_df = self._versions(segments)
        key = F.struct(*self.key)
        if len(segments) <= 1:
            return versions_df
        updates_df = (
            versions_df.filter(F.col("batch") > segments[0][1])
            .groupBy(KEY_HASH, *self.key)
            .max("batch")
        )
        latest = F.map_from_entries(F.collect_list(F.struct(key, "max(batch)"))).alias(
            "_newest"
        )
        joined_df = versions_df.join(
            updates_df.groupBy(KEY_HASH).agg(latest).hint("shuffle_hash"),
            KEY_HASH,
            "left",
        )
        return joined_df.filter(
            F.col("batch") == F.coalesce(F.try_element_at("_newest", key), "batch")
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col(self._live_column).isNotNull()) if self._live_column else df
        )


class _SnapshotTable(BatchTable):
    _LABEL = "edition"


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace a table by writing a full snapshot to ``edition=N`` alongside older ones. Return the stored snapshot."""
    return _SnapshotTable(df.sparkSession, path, df.schema.toNullable()).write(df)


def get_latest_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the latest snapshot directory, or ``path`` itself if it has no snapshots."""
    snapshot_ids = Folder(spark, path).numbered("edition")
    return f"{path}/edition={snapshot_ids[-1]}" if snapshot_ids else path


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any Parquet table written by a job."""
    if KeyedTable.exists(spark, path):
        return KeyedTable.open(spark, path).read()
    return spark.read.parquet(get_latest_snapshot_path(spark, path)).drop("batch")
