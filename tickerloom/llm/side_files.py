"""Bounded side tables that every task reads in full. Tasks write them to shared storage to avoid a driver collect."""

from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tickerloom.llm.steps import stored
from tickerloom.session import get_checkpoint_dir, work_folder
from tickerloom.sources.folders import Folder

# A shared directory with this URI scheme is mounted on every executor.
_MOUNTED = "file:"


class SideTable(NamedTuple):
    """A side table's Parquet files: local paths if ``is_mounted``, otherwise their ``SparkFiles`` names."""

    files: list[str]
    is_mounted: bool

    def read(self) -> pa.Table:
        """Read the full table from within a task."""
        paths = self.files if self.is_mounted else map(SparkFiles.get, self.files)
        return pa.concat_tables(
            pq.ParquetFile(path, memory_map=True).read(use_threads=False)
            for path in paths
        )


def write_side_table(rows: DataFrame) -> SideTable:
    """Write ``rows`` as a side table. The caller must bound its size. Each executor downloads remote files once."""
    spark = rows.sparkSession
    if Folder(spark, get_checkpoint_dir(spark)).full_path().startswith(_MOUNTED):
        return SideTable(
            [unquote(urlparse(file).path) for file in stored(rows).inputFiles()], True
        )
    # Executors that start later fetch every file added to the session, so these must not be in a scratch directory.
    files = stored(rows, work_folder(spark, "side")).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return SideTable([file.rpartition("/")[2] for file in files], False)
