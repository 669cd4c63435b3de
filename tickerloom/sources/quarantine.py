"""The quarantine table where each job stores rejected records for repair and replay."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.operators.rejects import REJECTS_SCHEMA
from tickerloom.sources.store import BatchTable


def write_rejects(output: str, batch_id: int | None, *reject_dfs: DataFrame) -> None:
    """Write one batch's rejected records to ``<output>/rejects``."""
    combined_df = reduce(DataFrame.unionByName, reject_dfs)
    get_rejects_table(combined_df.sparkSession, output).write(combined_df, batch_id)


def get_rejects_table(
    spark: SparkSession, output: str, **metrics: Column
) -> BatchTable:
    """Return the table that ``write_rejects`` writes to."""
    return BatchTable(spark, f"{output}/rejects", REJECTS_SCHEMA, metrics=metrics)
