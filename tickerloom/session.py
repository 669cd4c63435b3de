"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column doubles the time it takes to build a batch's query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, every stream starts its own Python workers and recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single batch needs more than the default 100 generated classes, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With ICU, an executor's first call to lower() spends many seconds building case mapping tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Use smaller batches because rows contain full pages and 6 KB vectors.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Feeds compress about 100x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE coalesce small cached results so they don't write one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A long-running stream would otherwise accumulate checkpoints from completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because the deduplication state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Below this size, shuffling is cheaper than checking whether a shuffle is needed.
_SMALL_INPUT_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run in externally created sessions."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 8 MB, unless the session already sets a limit.

    By default, a batch of pages or vectors is many times larger, and every worker holds several copies of it.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for runs without an explicit output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory for the block's ``materialize`` calls. It is deleted on exit, so commit results first."""
    scratch_dir = work_folder(spark, "scratch")
    reset_token = _scratch_folder.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scratch_folder.reset(reset_token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_materialization_dir(spark: SparkSession) -> str:
    """Return the current ``materialize`` directory. Pass it for results that must outlive a nested ``scratch`` block."""
    return _scratch_folder.get() or get_checkpoint_dir(spark).rstrip("/")


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write to Parquet and read it back. Like ``checkpoint``, but with size statistics and column pruning."""
    path = f"{output_dir or get_materialization_dir(rows.sparkSession)}/saved-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan whose splits would leave most cores idle. Large scans are not shuffled."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(scan) < _SMALL_INPUT_BYTES
        and 2 * len(scan.inputFiles()) <= n_cores
    ):
        return scan.repartition(n_cores)
    n_splits = scan.rdd.getNumPartitions()
    if n_cores < 2 * n_splits <= 4 * n_cores:
        # A file with few Parquet row groups leaves most of its splits empty.
        n_splits = scan.select(F.spark_partition_id()).distinct().count()
    return scan.repartition(n_cores) if 2 * n_splits <= n_cores else scan


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size from plan statistics without running a job. Very large if the size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
