"""Parse snapshots of the latest-filings feeds and detect gaps and outages."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.filings import accession_id, filer_cik
from tickerloom.operators.ordered import with_window_columns, count_before, lag
from tickerloom.operators.rows import compute_once
from tickerloom.session import checkpoint

FILING_FIELDS = ("id", "title", "link", "cik", "form_type")

_SNAPSHOT_BATCH_SIZE = 16
_ENTRY_FIELDS = ("id", "title", "link", "form_type")
_ENTRIES_SCHEMA = (
    f"array<struct<{','.join(f'{name}:string' for name in _ENTRY_FIELDS)}>>"
)


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_entry(entry: ElementTree.Element) -> dict[str, str | None]:
    fields = {}
    for child in entry:
        name = _local_name(child)
        if name in ("id", "title"):
            fields.setdefault(name, "".join(child.itertext()))
        elif name == "link" and child.get("type") == "text/html":
            fields.setdefault("link", child.get("href"))
        elif name == "category":
            fields.setdefault("form_type", child.get("term"))
    return fields


def _parse_snapshot(body: str | None) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    return [_parse_entry(child) for child in root if _local_name(child) == "entry"]


def _parse_snapshots(bodies: pa.Array) -> pa.Array:
    entries_type = pa.list_(pa.struct([(name, pa.string()) for name in _ENTRY_FIELDS]))
    # Parse in small batches: entries use several times more memory as Python objects than in Arrow.
    batches = (
        bodies[start : start + _SNAPSHOT_BATCH_SIZE]
        for start in range(0, len(bodies) or 1, _SNAPSHOT_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array([_parse_snapshot(body.as_py()) for body in batch], entries_type)
            for batch in batches
        ]
    )


def _with_entries(polls: DataFrame) -> DataFrame:
    """Return HTTP 200 polls with their parsed ``entries``, which is null if the body is malformed XML.

    ``from_xml`` is avoided because it accepts text after the root and distinguishes elements by namespace prefix.
    """
    parse_udf = F.arrow_udf(_parse_snapshots, _ENTRIES_SCHEMA)
    return compute_once(
        polls.filter(F.col("status") == 200), "entries", parse_udf("body")
    )


def _is_complete(entry: Column) -> Column:
    required_values = [
        accession_id(entry["id"]),
        entry["title"],
        entry["link"],
        entry["form_type"],
    ]
    return (
        F.least(*[F.zeroifnull(F.octet_length(value)) for value in required_values]) > 0
    )


def parse_feed_entries(polls: DataFrame) -> DataFrame:
    """Parse HTTP 200 polls into one filing row per feed entry.

    Incomplete entries get a ``reject_reason`` and a ``payload``. A malformed snapshot yields one such row.
    """
    is_malformed = F.col("entries").isNull()
    snapshots = _with_entries(polls).filter(is_malformed | (F.size("entries") > 0))
    rows = snapshots.select(
        "poll_id", F.when(is_malformed, F.col("body")).alias("broken"), "entries"
    ).select(
        "poll_id", "broken", F.posexplode_outer("entries").alias("entry_index", "entry")
    )
    entry = F.col("entry")
    reason = F.when(entry.isNull(), "bad_xml").when(
        ~_is_complete(entry), "incomplete_entry"
    )
    return rows.select(
        "poll_id",
        "entry_index",
        accession_id(entry["id"]).alias("id"),
        "entry.title",
        "entry.link",
        filer_cik(entry["title"]).alias("cik"),
        "entry.form_type",
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), F.coalesce(F.to_json(entry), "broken")).alias(
            "payload"
        ),
    )


def detect_feed_gaps(polls: DataFrame) -> DataFrame:
    """Compare each valid snapshot with the previous one, flagging a possible gap if they share no filings."""
    ids = F.array_distinct(
        F.transform(
            F.filter("entries", _is_complete), lambda entry: accession_id(entry["id"])
        )
    )
    snapshots = compute_once(_with_entries(polls), "ids", ids).select(
        "poll_id", "feed_url", "ids"
    )
    # Checkpoint because windowing a hot feed reads its rows more than once, and parsing is expensive.
    valid_snapshots = checkpoint(snapshots.filter(F.size("ids") > 0))
    with_previous = with_window_columns(
        valid_snapshots,
        ["feed_url"],
        ["poll_id"],
        before=lag(F.struct("poll_id", "ids")),
    )
    n_new = F.size(F.array_except("ids", F.coalesce("before.ids", F.array())))
    return with_previous.select(
        "poll_id",
        "feed_url",
        F.col("before.poll_id").alias("previous_poll_id"),
        F.size("ids").alias("n_filings"),
        n_new.alias("n_new"),
        (F.col("before").isNotNull() & (n_new == F.size("ids"))).alias("possible_gap"),
    )


def poll_succeeded() -> Column:
    """Return whether a poll got HTTP 200 and a non-null body, even an empty or malformed one."""
    return F.col("status").eqNullSafe(200) & F.col("body").isNotNull()


def count_missed_polls(polls: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Count consecutive failed polls per feed as ``n_missed``, keyed by the next ``poll_id`` that ``succeeded``.

    A run of failures that is still open has a null ``poll_id``. ``open_runs`` holds those from earlier batches.
    """
    keys = ["feed_url"]
    order = ["is_batch_end", "poll_id"]
    # A success ends a run of failures, and so does the end of the batch.
    poll_events = polls.withColumnRenamed("succeeded", "ends_run").withColumn(
        "is_batch_end", F.lit(False)
    )
    feeds = polls.select(keys).union(open_runs.select(keys)).distinct()
    batch_ends = feeds.withColumns(
        {"is_batch_end": F.lit(True), "ends_run": F.lit(True)}
    )
    history = poll_events.unionByName(batch_ends, allowMissingColumns=True)
    run_ends = with_window_columns(
        history, keys, order, failures=count_before(~F.col("ends_run"))
    ).filter("ends_run")

    # Run length is the increase in cumulative failures since the previous run. An open run sets a negative baseline.
    baselines = open_runs.select("feed_url", (-F.col("n_missed")).alias("failures"))
    boundaries = run_ends.unionByName(baselines, allowMissingColumns=True)
    runs = with_window_columns(
        boundaries, keys, order, earlier=lag(F.col("failures"))
    ).filter("ends_run")
    return runs.select(
        "feed_url",
        "poll_id",
        (F.col("failures") - F.zeroifnull("earlier")).alias("n_missed"),
    )
