"""Deduplicate lines, paragraphs and copied passages, keeping the earliest occurrence of each.

Each unit (a line or paragraph) is normalised to lower-case words, ignoring punctuation and whitespace, and hashed to
128 bits. Digests are grouped across the corpus, and all but the earliest occurrence by rank, id and offset are removed.
A short unit such as "Thank you" can repeat by chance, so it is removed only if it appears in many documents, is
adjacent to another repeated unit, or is the entire text of its document.

A passage copied into the middle of a line, or wrapped over short lines, shares no full line with its source, so every
window of ``passage_words`` words is also treated as a unit. A window is removed unless it is or overlaps its own
earliest occurrence. One row per window would be several times the size of the corpus, so consecutive windows are
shuffled as a single run if they share an anchor, the sub-window with the minimum hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Identical runs are deduplicated as a whole. Only differing runs with the same anchor, which occur at
passage boundaries, are expanded and compared window by window.

Null texts stay null, and long texts are never truncated. Rows with a null ``doc_id`` pass through unchanged. Duplicate
rows count as one document and get identical results. Empty input produces empty output. Output columns overwrite input
columns of the same name.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.steps import stored, sanitized_text
from tickerloom.llm.words import (
    NEWLINE,
    UnicodeWords,
    lengths_to_offsets,
    split_batches,
    window_hashes,
)
from tickerloom.operators.skew import prefilter_by_keys

# The two halves of a digest. Units can share removable text only if their anchors match.
_DIGEST_KEYS = ["anchor", "digest"]
_DOCUMENT_KEYS = ["doc_id", "version"]
_OCCURRENCES_SCHEMA = "rank double, doc_id long, version int, start long, end long, anchor long, digest long, is_short boolean, unit int"

_Batches = Iterator[pa.RecordBatch]


class RepeatConfig(NamedTuple):
    """Settings for repeat detection."""

    paragraphs: bool = False
    """Whether to split units on blank lines instead of on every line break."""
    least_words: int | None = 20
    """Minimum word count at which a repeated line or paragraph is always removed. If None, match passages only."""
    passage_words: int | None = 50
    """Minimum word count at which a repeated passage is fully removed, at any position. If None, match units only."""
    many_documents: int = 10
    """Minimum document frequency at which a short unit counts as boilerplate, such as a menu or a footer."""
    report: bool = False
    """Whether to count the removed passages and list the short repeats that were kept as possible chance matches."""


def _unit_extents(words: UnicodeWords, units: RepeatConfig) -> tuple[np.ndarray, ...]:
    """Return the half-open word range and character range, including the line break, of each unit that has words."""
    ends = np.flatnonzero(words.letters == ord("\n")) + 1
    if units.paragraphs:
        is_blank = (
            np.diff(lengths_to_offsets(words.kinds > NEWLINE)[ends], prepend=0) == 0
        )
        ends = np.union1d(ends[is_blank], words.origins[1:])
    starts = np.append(0, ends[:-1])
    word_starts = np.searchsorted(words.starts, starts)
    word_ends = np.searchsorted(words.starts, ends)
    has_words = word_ends > word_starts
    return (
        word_starts[has_words],
        word_ends[has_words],
        starts[has_words],
        ends[has_words],
    )


def _window_starts(words: UnicodeWords, width: int) -> np.ndarray:
    """Return the first word index of every window that does not cross a text boundary."""
    end_text_indices = words.owners[width - 1 :]
    return np.flatnonzero(words.owners[: len(end_text_indices)] == end_text_indices)


def _word_range_extents(
    words: UnicodeWords, word_starts: np.ndarray, word_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    return word_starts, word_ends, words.starts[word_starts], words.ends[word_ends - 1]


def _winnowed_runs(
    words: UnicodeWords, passage_words: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the anchors and extents of the maximal runs of windows that share an anchor."""
    anchor_words = -(-3 * passage_words // 4)
    hashes = window_hashes(words.hashes, anchor_words)
    starts = anchor_indices = _window_starts(words, passage_words)
    if len(starts):
        candidates = np.lib.stride_tricks.sliding_window_view(
            hashes, passage_words - anchor_words + 1
        )
        anchor_indices = starts + candidates.argmin(axis=1)[starts]
    is_run_start = np.diff(anchor_indices, prepend=-1) > 0
    extents = _word_range_extents(
        words, starts[is_run_start], starts[np.roll(is_run_start, -1)] + passage_words
    )
    return hashes[anchor_indices[is_run_start]].view(np.int64), extents


def _digest_columns(
    batch: pa.RecordBatch, words: UnicodeWords, extents: tuple[np.ndarray, ...]
) -> dict:
    """Build the occurrence columns for the given extents. Each text starts at ``offset`` within its document."""
    word_starts, word_ends, starts, ends = extents
    hashes = memoryview(words.hashes)
    text_indices = words.owners[word_starts]
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(word_starts.tolist(), word_ends.tolist())
    ]
    shifts = batch["offset"].to_numpy()[text_indices] - words.origins[text_indices]
    text_ends = words.origins[text_indices + 1] - 1
    columns = {
        name: batch[name].take(text_indices) for name in ("rank", *_DOCUMENT_KEYS)
    }
    columns |= {"start": starts + shifts, "end": np.minimum(ends, text_ends) + shifts}
    columns |= dict(
        zip(_DIGEST_KEYS, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T)
    )
    return columns | {
        "is_short": np.zeros(len(word_starts), bool),
        "unit": pa.nulls(len(word_starts), pa.int32()),
    }


def _unit_position_columns(
    words: UnicodeWords, word_starts: np.ndarray, word_ends: np.ndarray, min_words: int
) -> dict:
    """Build ``unit`` (the index within the text) and ``is_short`` (under ``min_words`` and not the entire text)."""
    text_indices = words.owners[word_starts]
    positions = (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    ).astype(np.int32)
    return {
        "is_short": word_ends - word_starts
        < np.minimum(words.counts[text_indices], min_words),
        "unit": positions,
    }


def _unit_occurrences(units: RepeatConfig, batches: _Batches) -> _Batches:
    for batch in split_batches(batches):
        words = UnicodeWords(batch["text"])
        if units.least_words is not None:
            extents = _unit_extents(words, units)
            yield pa.record_batch(
                _digest_columns(batch, words, extents)
                | _unit_position_columns(words, *extents[:2], units.least_words)
            )
        if units.passage_words:
            anchors, extents = _winnowed_runs(words, units.passage_words)
            yield pa.record_batch(
                _digest_columns(batch, words, extents) | {"anchor": anchors}
            )


def _extract_excerpts(batches: _Batches) -> _Batches:
    for batch in split_batches(batches):
        spans, text_indices, texts = (
            batch["spans"].flatten(),
            batch["spans"].value_parent_indices(),
            batch["text"].tolist(),
        )
        locations = zip(
            text_indices.tolist(),
            spans.field("start").tolist(),
            spans.field("end").tolist(),
        )
        excerpts = pa.array(
            [texts[index][start:end] for index, start, end in locations],
            pa.large_string(),
        )
        documents = batch.select(["rank", *_DOCUMENT_KEYS]).take(text_indices)
        yield documents.append_column("offset", spans.field("start")).append_column(
            "text", excerpts
        )


def _window_occurrences(width: int, batches: _Batches) -> _Batches:
    for batch in split_batches(_extract_excerpts(batches)):
        words = UnicodeWords(batch["text"])
        starts = _window_starts(words, width)
        yield pa.record_batch(
            _digest_columns(
                batch, words, _word_range_extents(words, starts, starts + width)
            )
        )


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(sanitized_text()).alias("version"),
        *columns
    )


def _filter_shared_anchors(df: DataFrame) -> DataFrame:
    """Keep rows whose anchor occurs more than once. Few do, so counting on the key alone avoids ranking most rows."""
    return df.join(
        stored(df.groupBy("anchor").count().filter("count > 1").drop("count")),
        "anchor",
        "left_semi",
    )


def _flag_repeats(occurrences: DataFrame, units: RepeatConfig) -> DataFrame:
    """Return occurrences that share an anchor, setting ``is_repeat`` on duplicates that do not overlap the earliest.

    ``is_short`` is cleared for units that appear in at least ``units.many_documents`` documents.
    """
    occurrences = stored(_filter_shared_anchors(occurrences))
    earliest = occurrences.groupBy(_DIGEST_KEYS).agg(
        F.min(F.struct("rank", *_DOCUMENT_KEYS, "start", "end")).alias("kept")
    )
    doc_counts = (
        occurrences.filter("is_short")
        .groupBy(_DIGEST_KEYS)
        .agg(F.count_distinct("doc_id").alias("n_holders"))
    )
    is_repeat = F.expr(
        "doc_id != kept.doc_id OR version != kept.version OR start >= kept.end"
    ).alias("is_repeat")
    is_short = (F.col("is_short") & (F.col("n_holders") < units.many_documents)).alias(
        "is_short"
    )
    joined = occurrences.join(
        stored(earliest.join(doc_counts, _DIGEST_KEYS, "left")), _DIGEST_KEYS
    )
    return joined.select(
        *_DOCUMENT_KEYS, "start", "end", "anchor", "unit", is_short, is_repeat
    )


def _select_repeated_units(flagged: DataFrame) -> DataFrame:
    """Return the repeated units, clearing ``is_short`` for those adjacent to another repeated unit."""
    window_spec = Window.partitionBy(_DOCUMENT_KEYS).orderBy("unit")
    unit = F.col("unit")
    is_adjacent = (F.lag(unit).over(window_spec) == unit - 1) | (
        F.lead(unit).over(window_spec) == unit + 1
    )
    repeats = (
        flagged.filter("is_repeat AND unit IS NOT NULL")
        .repartition(*_DOCUMENT_KEYS)
        .distinct()
    )
    return repeats.withColumn(
        "is_short", F.col("is_short") & ~is_adjacent.eqNullSafe(True)
    )


def _find_repeats(texts: DataFrame, units: RepeatConfig) -> DataFrame:
    """Find all repeats by matching whole units and runs first, then individual windows within differing runs."""
    occurrences = texts.withColumn("offset", F.lit(0)).mapInArrow(
        partial(_unit_occurrences, units), _OCCURRENCES_SCHEMA
    )
    if not units.passage_words:
        return _select_repeated_units(_flag_repeats(occurrences, units))
    flagged = stored(_flag_repeats(occurrences, units))
    unresolved = _filter_shared_anchors(
        flagged.filter("NOT is_repeat").distinct()
    ).groupBy(_DOCUMENT_KEYS)
    unresolved = stored(
        unresolved.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    unresolved_texts = prefilter_by_keys(texts, unresolved, ["doc_id"]).join(
        unresolved, _DOCUMENT_KEYS
    )
    windows = unresolved_texts.mapInArrow(
        partial(_window_occurrences, units.passage_words), _OCCURRENCES_SCHEMA
    )
    passages = flagged.union(_flag_repeats(stored(windows), units)).filter(
        "is_repeat AND unit IS NULL"
    )
    return _select_repeated_units(flagged).union(passages)


def _spans_to_remove(docs: DataFrame, units: RepeatConfig, rank: Column) -> DataFrame:
    """Return the sorted, merged ``spans`` of each document with repeats, listing ``short`` repeats separately."""
    texts = _keyed(docs, rank.alias("rank"), sanitized_text().alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    repeats = _find_repeats(texts, units)
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS, "is_short").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = repeats.withColumn(
        "run", F.count_if(F.col("start") > prev_max_end).over(window_spec)
    )
    span = F.struct(F.min("start"), F.max("end")).cast("struct<start int, end int>")
    spans = runs.groupBy(*_DOCUMENT_KEYS, "is_short", "run").agg(
        span.alias("span"), F.expr("max(unit IS NULL) AS passage")
    )
    return spans.groupBy(_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_short"), F.col("span")))).alias(
            "spans"
        ),
        F.sort_array(F.collect_list(F.when(F.col("is_short"), F.col("span")))).alias(
            "short"
        ),
        F.count_if("passage").alias("n_passages"),
    )


def remove_repeats(
    docs: DataFrame, units: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove repeats from ``text`` and add the ``removed`` spans, as code point offsets into the original text.

    ``rank`` is a numeric or timestamp column. The occurrence with the lowest rank is kept, with nulls last and ties
    broken by the lowest ``doc_id``. With ``report``, ``n_passages`` counts the removed spans that contain a full
    passage, which distinguishes copied content from boilerplate. ``short_repeats`` lists the original spans of short
    units that may repeat by chance. These remain in ``text`` unless they are part of a removed passage.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        def remove_spans(text: str, spans: list[dict]) -> str:
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            return "".join(text[start:end] for start, end in zip(starts, ends))

        pairs = zip(texts.to_pylist(), removed.to_pylist())
        return pa.array(
            [remove_spans(text, spans) if spans else None for text, spans in pairs],
            pa.string(),
        )

    rank = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    spans = stored(_spans_to_remove(docs, units, rank))
    joined = _keyed(docs, F.struct("*").alias("row")).join(
        spans, _DOCUMENT_KEYS, "left"
    )
    deduplicated_text = remove_spans_udf(
        F.when(F.size("spans") > 0, sanitized_text("row.text")), "spans"
    )
    row = F.col("row").withField("text", F.coalesce(deduplicated_text, "row.text"))
    row = row.withField("removed", F.coalesce("spans", F.array()))
    if units.report:
        row = row.withField("n_passages", F.zeroifnull("n_passages"))
        row = row.withField("short_repeats", F.coalesce("short", F.array()))
    return joined.select(row.alias("row")).select("row.*")
