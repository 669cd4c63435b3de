"""Compaction jobs that maintain read performance for tables written by long-running streams."""

import logging
import time

from pyspark.sql import SparkSession

from tickerloom.sources.folders import Folder
from tickerloom.sources.store import KeyedTable

log = logging.getLogger(__name__)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the batches of a keyed table into one, so that reads need only a plain scan."""
    KeyedTable.open(spark, table).compact()


def compact_output(
    spark: SparkSession,
    output: str,
    *,
    least_pieces: int = 16,
    every_seconds: int | None = None,
) -> list[str]:
    """Compact the keyed tables under ``output`` that have at least ``least_pieces`` folders, and return their paths.

    Compaction runs concurrently with the writing job, per bucket and without a shuffle. If ``every_seconds`` is set,
    it repeats until stopped.
    """
    while True:
        paths = [
            path
            for path in Folder(spark, output).matching("*")
            if KeyedTable.exists(spark, path)
        ]
        tables_to_compact = [
            table
            for path in paths
            if (table := KeyedTable.open(spark, path)).n_pieces() >= least_pieces
        ]
        for table in tables_to_compact:
            table.compact()
            log.info("Compacted %s", table.path)
        if every_seconds is None:
            return [table.path for table in tables_to_compact]
        time.sleep(every_seconds)
