"""An index partitioned into cells of similar vectors (IVF) for approximate nearest neighbour search.

A build writes the centroids and the records partitioned by cell. Later uploads are upserted into that build's changes
table. A rebuild starts with no changes, and is worthwhile once many have accumulated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.vectors import is_nonzero_vector
from tickerloom.jobs.search_index import read_index
from tickerloom.operators.cells import (
    CENTRES_SCHEMA,
    Cells,
    assign_cells,
    cells_to_dataframe,
    cells_from_centres,
    fit_cells,
)
from tickerloom.operators.index import (
    checked_uploads,
    get_current_records,
    filter_searchable,
    filter_valid_uploads,
)
from tickerloom.operators.rejects import filter_accepted, select_rejects
from tickerloom.session import cached
from tickerloom.sources.model_tags import ModelTag, read_model_tag, write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import BatchTable, KeyedTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming.runner import DRAIN, StreamOptions, run_stream, stream_table

CELL_RECORDS_SCHEMA = "id string, seq bigint, content string, meta string, vector array<float>, score double, cell int"

_FIELDS = ["seq", "content", "meta", "vector"]


@dataclass(frozen=True)
class CellIndex:
    """Searchable records, partitioned by ``cell``, and the cell centroids."""

    records: DataFrame
    centres: DataFrame


def _open_tables(spark: SparkSession, path: str) -> tuple[BatchTable, BatchTable]:
    records_table = BatchTable(
        spark, f"{path}/records", CELL_RECORDS_SCHEMA, partition_by=["cell"]
    )
    return records_table, BatchTable(spark, f"{path}/centres", CENTRES_SCHEMA)


def _get_increments_path(path: str, build_id: int) -> str:
    return f"{path}/growth/build={build_id}"


def _assign_records_to_cells(records: DataFrame, cells: Cells) -> DataFrame:
    """Assign records to cells. Zero-vector records get a null cell, but are kept to supersede older uploads."""
    unsearchable = records.filter(~is_nonzero_vector(F.col("vector"))).select(
        "id", "seq"
    )
    return assign_cells(filter_searchable(records), cells).unionByName(
        unsearchable, allowMissingColumns=True
    )


def open_cell_index(spark: SparkSession, path: str) -> CellIndex | None:
    """Open the latest complete build at ``path`` with its incremental changes, or return None if there is no build."""
    records_table, centroids_table = _open_tables(spark, path)
    if (build_id := centroids_table.next_batch() - 1) < 0:
        return None
    records = records_table.read_last(before=build_id + 1)
    if KeyedTable.exists(
        spark, changes_path := f"{_get_increments_path(path, build_id)}/changes"
    ):
        changes = KeyedTable.open(spark, changes_path).read()
        records = records.join(changes, "id", "left_anti").unionByName(changes)
    return CellIndex(
        records.dropna(subset="cell"), centroids_table.read_last(before=build_id + 1)
    )


def build_cell_index(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    n_cells: int | None = None,
    before: str | None = None,
) -> CellIndex:
    """Cluster an index into cells, and write ``<output>/records``, partitioned by cell, and ``<output>/centres``.

    If ``before`` is set to a timestamp such as ``2024-05-29T00:00:00Z``, ``index`` is read as an upload log and only
    earlier uploads are included.
    """
    write_model_tag(spark, output, model_tag := read_model_tag(spark, index))
    if before is None:
        records = read_index(spark, index, _FIELDS)
    else:
        uploads = read_table(spark, index, schemas.UPLOADS_SCHEMA).filter(
            F.col("uploaded_at") < F.to_timestamp(F.lit(before))
        )
        records = get_current_records(
            filter_valid_uploads(uploads, (model_tag or ModelTag()).dimensions).select(
                "id", *_FIELDS
            )
        )
    records_table, centroids_table = _open_tables(spark, output)
    with cached(records):
        cells = fit_cells(filter_searchable(records), n_cells)
        written = records_table.write(
            _assign_records_to_cells(records, cells).hint("rebalance", "cell")
        )
    # Write the centroids last, under the same batch id, so that an incomplete build is never opened.
    return CellIndex(
        written.dropna(subset="cell"),
        centroids_table.write(
            cells_to_dataframe(spark, cells), records_table.next_batch() - 1
        ),
    )


def grow_cell_index(
    spark: SparkSession,
    uploads: str,
    index: str,
    *,
    since: str | None = None,
    options: StreamOptions = DRAIN,
) -> CellIndex:
    """Upsert and delete the records of a cell index from a stream of uploads, keeping its centroids fixed.

    If ``since`` is set, earlier uploads are assumed to be indexed already. Each batch is searchable once committed.
    """
    records_table, centroids_table = _open_tables(spark, index)
    if (build_id := centroids_table.next_batch() - 1) < 0:
        raise FileNotFoundError(f"No cell index was built at {index}.")
    output = _get_increments_path(index, build_id)
    dimensions = (read_model_tag(spark, index) or ModelTag()).dimensions
    cells = cells_from_centres(centroids_table.read_last(before=build_id + 1))
    changes_table = KeyedTable(spark, f"{output}/changes", CELL_RECORDS_SCHEMA, ["id"])
    # The base records are partitioned by cell, so copy their versions once into a table that supports lookups by id.
    base_versions = KeyedTable(
        spark, f"{output}/built", "id string, seq bigint", ["id"]
    )
    if not base_versions.has(0):
        base_versions.write(
            records_table.read_last(before=build_id + 1).select("id", "seq"), 0
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(checked_uploads(batch, dimensions)) as validated:
            write_rejects(
                output, batch_id, select_rejects(validated, "uploads", "id", "seq")
            )
            incoming = get_current_records(
                filter_accepted(validated).select("id", *_FIELDS)
            )
            with cached(
                changes_table.improvements(
                    base_versions.improvements(incoming, ["seq"]), ["seq"], batch_id
                )
            ) as updates:
                changes_table.write(_assign_records_to_cells(updates, cells), batch_id)

    stream = stream_table(spark, uploads, schemas.UPLOADS_SCHEMA, options)
    is_new = (
        F.lit(True)
        if since is None
        else F.col("uploaded_at") >= F.to_timestamp(F.lit(since))
    )
    run_stream(stream.filter(is_new), process_batch, output, options)
    return open_cell_index(spark, index)
