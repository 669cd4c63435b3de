"""Readers for directory trees, JSON Lines files and ticker listings."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.json import (
    is_json,
    is_object,
    get_json_field,
    members,
    parse_json,
)
from tickerloom.functions.text import decode_utf8, is_blank
from tickerloom.operators.ordered import with_window_columns, sum_before
from tickerloom.operators.rows import compute_once
from tickerloom.operators.skew import join_numeric_lookup
from tickerloom.schemas import FILES_SCHEMA
from tickerloom.session import checkpoint, materialize
from tickerloom.sources.arrow_files import resolve_arrow_path
from tickerloom.sources.folders import Folder

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp, n_bytes bigint, is_folder boolean"
)
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 256 << 10

_Batches = Iterator[pa.RecordBatch]


def _list_entries(location: str, batches: _Batches) -> _Batches:
    fs, root = resolve_arrow_path(location)
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        file_infos = fs.get_file_info(FileSelector(f"{root}/{folder}".rstrip("/")))
        if entries := [
            info
            for info in file_infos
            if info.type in (FileType.File, FileType.Directory)
        ]:
            columns = zip(
                *(
                    (
                        info.path[len(root) + 1 :],
                        info.mtime,
                        info.size or 0,
                        not info.is_file,
                    )
                    for info in entries
                )
            )
            yield pa.record_batch(
                list(map(pa.array, columns)),
                ["file_path", "modified_at", "n_bytes", "is_folder"],
            )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, including hidden ones, with their relative ``file_path``, ``modified_at`` and ``n_bytes``.

    Tasks traverse the tree breadth-first and each level is materialized, so no single process holds all the paths.
    """
    if not (root := Folder(spark, folder)).exists():
        raise FileNotFoundError(f"There is no input at {folder}.")
    folders = spark.sql("SELECT '' AS file_path")
    n_folders = 1
    levels = []
    while n_folders:
        partitioned = folders.repartition(
            min(n_folders, 4 * spark.sparkContext.defaultParallelism), "file_path"
        )
        levels.append(
            materialize(
                partitioned.mapInArrow(
                    partial(_list_entries, root.full_path()), _ENTRY_SCHEMA
                )
            )
        )
        folders = levels[-1].filter("is_folder").select("file_path")
        n_folders = folders.count()
    return reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")


def _read_file_contents(location: str, batches: _Batches) -> _Batches:
    fs, root = resolve_arrow_path(location)
    for batch in batches:
        start, bodies, n_bytes = 0, [], 0
        for stop, path in enumerate(batch["file_path"].to_pylist(), 1):
            with fs.open_input_file(f"{root}/{path}") as file:
                bodies.append(file.read())
            if (
                n_bytes := n_bytes + len(bodies[-1])
            ) >= _BYTES_PER_BATCH or stop == len(batch):
                yield batch[start:stop].append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                start, bodies, n_bytes = stop, [], 0


def scan_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files from ``list_files`` whose names match a glob pattern, as ``schemas.FILES_SCHEMA`` rows.

    Spark's built-in reader would list them in a single process, and skips names starting with a dot or an underscore.
    """
    matching_files = filter_by_file_name(list_files(spark, folder), pattern)
    n_bytes = matching_files.select(
        F.zeroifnull(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES))
    ).first()[0]
    n_tasks = spark.sparkContext.defaultParallelism + n_bytes // _BYTES_PER_TASK
    partitioned = matching_files.drop("n_bytes").repartition(n_tasks, "file_path")
    return partitioned.mapInArrow(
        partial(_read_file_contents, Folder(spark, folder).full_path()), FILES_SCHEMA
    )


def filter_by_file_name(files: DataFrame, pattern: str) -> DataFrame:
    """Filter files by name using a case-sensitive glob pattern that supports ``*`` and ``?``."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    name_regex = "".join(
        wildcards.get(char, rf"\x{{{ord(char):x}}}") for char in pattern
    )
    return files.filter(F.col("file_path").rlike(rf"(?:\A|/){name_regex}\z"))


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def with_line_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with the file metadata ``numbered`` needs to order them."""
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(
        path.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        _strip_carriage_return(F.make_valid_utf8("value")).alias("raw_line"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file and a 0-based global ``position`` to the output of ``with_line_metadata``.

    ``position`` is ordered by file modification time, file name and line number.

    Lines are counted per file split and only the counts are sorted, so a large file is still read in parallel and its
    lines are never shuffled. The lines are materialized first because a second scan may split files differently.
    """
    split_id = F.xxhash64(F.spark_partition_id(), "file_name", "split_start")
    rows = materialize(
        lines.withColumns({"_split": split_id, "_row": F.monotonically_increasing_id()})
    )
    order_cols = ["written_at", "file_name", "split_start", "first"]
    preceding_lines = sum_before(F.col("lines"))
    splits = rows.groupBy(*order_cols[:-1], "_split").agg(
        F.min("_row").alias("first"), F.count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_name").orderBy(order_cols)
    splits = checkpoint(
        splits.withColumns(
            {"everything": F.lit(0), "through": F.sum("lines").over(file_window)}
        )
    )
    offsets = with_window_columns(
        splits, ["everything"], order_cols, earlier=preceding_lines
    ).selectExpr(
        "_split",
        "through - lines + 1 - first AS _to_line_no",
        "earlier - first AS _to_position",
    )
    rows_with_offsets = join_numeric_lookup(rows, offsets, ["_split"])
    index_cols = [
        F.expr(f"_row + _to_{name} AS {name}") for name in ("line_no", "position")
    ]
    return rows_with_offsets.select(*lines.columns, *index_cols).drop("split_start")


def _validate_json_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.filter(~is_blank(line)).select(
        "file_path", "line_no", line, is_json(line).alias("is_json")
    )


def jsonl_from_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the non-blank lines of JSON Lines files of any size, with 1-based line numbers and an ``is_json`` flag."""
    lines = numbered(with_line_metadata(spark.read.text(paths, lineSep="\n")))
    return _validate_json_lines(
        lines.withColumnsRenamed({"file_name": "file_path", "raw_line": "line"})
    )


def jsonl_from_blobs(files: DataFrame) -> DataFrame:
    """Return the same output as ``jsonl_from_paths`` for files stored as rows of ``file_path`` and ``body``."""
    exploded_lines = F.posexplode(F.split(decode_utf8(F.col("body")), "\n")).alias(
        "position", "line"
    )
    lines = files.select("file_path", exploded_lines).withColumn(
        "line_no", F.col("position") + 1
    )
    return _validate_json_lines(
        lines.withColumn("line", _strip_carriage_return(F.col("line")))
    )


def parse_listings(files: DataFrame) -> DataFrame:
    """Parse each ticker file into a ``listing`` column, which is null if the file is not a JSON object."""
    listing = members(parse_json(decode_utf8(F.col("body"))))
    return compute_once(files, "listing", listing).select("file_path", "listing")


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per company with an integer key. ``is_first`` flags the ticker a CIK lookup returns."""
    company = F.col("company")
    entries = listings.select(
        "file_path", F.explode("listing").alias("name", "company")
    )
    companies = entries.filter(
        F.col("name").rlike(r"\A-?[0-9]+\z") & is_object(company)
    ).select(
        "file_path",
        F.col("name").try_cast("bigint").alias("row_no"),
        get_json_field(company, "cik_str", "bigint").alias("cik_str"),
        get_json_field(company, "ticker").alias("ticker"),
        get_json_field(company, "title").alias("title"),
    )
    # Window partitions are bounded in size: each comes from one file, which is a single input row.
    eligible_row_no = F.when(
        F.col("cik_str").isNotNull() & F.col("ticker").isNotNull(), F.col("row_no")
    )
    is_first = eligible_row_no == F.min(eligible_row_no).over(
        Window.partitionBy("file_path", "cik_str")
    )
    return companies.filter(F.col("row_no").isNotNull()).withColumn(
        "is_first", is_first.eqNullSafe(True)
    )
