"""Readers for Parquet input tables. A location is a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.functions.json import allow_duplicate_keys
from tickerloom.session import limit_arrow_batch_size
from tickerloom.sources.store import KeyedTable, get_latest_snapshot_path


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema. For job output tables, return only the current rows."""
    allow_duplicate_keys(spark)
    limit_arrow_batch_size(spark)
    if KeyedTable.exists(spark, location):
        return KeyedTable.open(spark, location).read().to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(
        get_latest_snapshot_path(spark, location), recursiveFileLookup=True
    )


def get_table_locations(input_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the named tables in the input directory."""
    return [f"{input_dir.rstrip('/')}/{name}.parquet" for name in table_names]


def load(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Load a table by name from the input directory."""
    return read_table(
        spark,
        *get_table_locations(input_dir, table_name),
        schemas.TABLE_SCHEMAS[table_name],
    )
