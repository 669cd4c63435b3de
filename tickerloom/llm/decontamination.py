"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Texts are tokenised into two views: lower-cased words, and a template in which numbers, names, units and persons are
typed slots. Sliding windows over both views are hashed and joined with the benchmark's. A slot-only window would match
any table of figures, so its hash also covers the tokens up to the nearest literal word. Windows that match an item at
the same offset form an alignment, which must contain at least half a window of literal words and have consistent slot
bindings: a name or unit repeated in the item maps to a single value, and distinct names map to distinct values.
Numbers can coincide by chance and pronouns depend on names, so neither is constrained. Punctuation and spacing are
ignored.

Null or empty texts and items match nothing, and texts are never truncated. Rows with the same ``doc_id``, including
null, are evaluated together, as are items with the same ``item_id``. Duplicate rows do not affect matches. An empty
benchmark leaves every document clean, and an empty corpus returns no rows. Other columns in either input are ignored.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.bloom import build_bloom_filter, marked_cells, probe_bloom_filter
from tickerloom.llm.side_files import SideTable
from tickerloom.llm.steps import select_id_and_text, stored, sanitized_text
from tickerloom.llm.words import (
    DIGIT,
    LOWER,
    NEWLINE,
    STOP,
    UPPER,
    UnicodeWords,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    unicode_word_hashes,
    split_batches,
    span_hashes,
    window_hashes,
)

_LITERAL, _NUMBER, _UNIT, _NAME, _PERSON = range(5)
_SLOT_TYPE_BITS = 3

# Spelled-out numbers, units of measure with their spelling variants, pronouns and kinship terms, and words that are
# capitalised only because they start a sentence.
_SLOT_WORDS = {
    _NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen""",
    _UNIT: """mm cm meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches foot/feet
        yard/yards mile/miles mg gram/grams kg/kilogram/kilograms ounce/ounces pound/pounds ton/tons ml
        liter/liters/litre/litres gallon/gallons cup/cups second/seconds minute/minutes hour/hours day/days week/weeks
        month/months year/years cent/cents dollar/dollars euro/euros yen percent degree/degrees mph kph""",
    _PERSON: """he him his himself she her hers herself they them their theirs themselves boy girl man woman brother
        sister father mother son daughter husband wife uncle aunt nephew niece grandfather grandmother""",
    _LITERAL: """a after all an and are as at before but by can did do does each find for from how if in is it its of on
        so that the then there these this to was we what when where which while who why with you""",
}
_SLOT_ENTRIES = [
    (slot_type, unicode_word_hashes(entry))
    for slot_type, entries in _SLOT_WORDS.items()
    for entry in entries.split()
]
_SLOT_WORD_HASHES = pd.Index(
    np.concatenate([spellings for _, spellings in _SLOT_ENTRIES])
)
_SLOT_WORD_TYPES = np.array(
    [slot_type for slot_type, spellings in _SLOT_ENTRIES for _ in spellings]
)
_SLOT_WORD_VALUES = np.array(
    [spellings[0] for _, spellings in _SLOT_ENTRIES for _ in spellings]
)

_FILTER_BITS_PER_WINDOW = 1024
_WINDOWS_SCHEMA = "window long, place long, first_word long, last_word long, start long, end long, slots array<long>"


class MatchConfig(NamedTuple):
    """Thresholds for deciding whether a document contains a benchmark item."""

    window: int = 8
    """Window size in tokens (words or slots). A shorter item forms a single window."""
    shortest_item: int = 5
    """Items with fewer words can occur by chance, so they must match a whole sentence, line or text verbatim."""
    least_words: int = 13
    """Consistent windows must cover at least this many of the item's words, or the fraction ``least_share`` of them."""
    least_share: float = 0.6


class _TokenView(NamedTuple):
    """Tokens with their first and last word indices. Slot values store the type in the low bits; literals have 0."""

    tokens: np.ndarray
    values: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def _literal_view(words: UnicodeWords) -> _TokenView:
    positions = np.arange(len(words.hashes))
    return _TokenView(words.hashes, np.zeros_like(words.hashes), positions, positions)


def _template_view(words: UnicodeWords) -> _TokenView:
    """Tokenise words into literals and typed slots, treating capitalised words as names.

    "Mary Jane", "twenty-one" and "1,250.50" each become a single slot.
    """
    first_char_kinds = words.kinds[words.starts]
    vocab_idx = _SLOT_WORD_HASHES.get_indexer(words.hashes)
    is_name = (first_char_kinds == UPPER) & (words.kinds[words.starts + 1] == LOWER)
    types = np.where(
        vocab_idx >= 0,
        _SLOT_WORD_TYPES[vocab_idx],
        (first_char_kinds == DIGIT) * _NUMBER + is_name * _NAME,
    )

    candidates = 1 + np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != _LITERAL))
    separators = words.letters[words.ends[candidates - 1]]
    can_merge = np.isin(separators, list(b" -")) | np.isin(
        separators, list(b".,:/")
    ) & (types[candidates] == _NUMBER)
    is_token_start = np.ones(len(types), bool)
    is_token_start[
        candidates[
            can_merge & (words.starts[candidates] == words.ends[candidates - 1] + 1)
        ]
    ] = False

    first_words = np.flatnonzero(is_token_start)
    last_words = np.flatnonzero(np.roll(is_token_start, -1))
    canonical_hashes = np.where(
        vocab_idx >= 0, _SLOT_WORD_VALUES[vocab_idx], words.hashes
    )
    types = types[first_words].astype(np.uint64)
    hashes = np.add.reduceat(canonical_hashes, first_words)
    values = (hashes << _SLOT_TYPE_BITS | types) * (types != _LITERAL)
    return _TokenView(
        np.where(types != _LITERAL, mix64(types), ~hashes),
        values,
        first_words,
        last_words,
    )


def _anchored_windows(
    words: UnicodeWords, view: _TokenView, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start token index and hash of each window.

    A slot-only window is emitted once per side that has a literal word, with its hash extended to that word.
    """
    hashes = window_hashes(view.tokens, width)
    n_literals_before = lengths_to_offsets(view.values == 0)
    is_slot_only = n_literals_before[width:] == n_literals_before[: len(hashes)]
    if not is_slot_only.any():
        return np.arange(len(hashes)), hashes
    slot_only = np.flatnonzero(is_slot_only)
    literals = np.flatnonzero(view.values == 0)
    starts = np.tile(slot_only, 2)
    nearest = np.append(n_literals_before[slot_only] - 1, n_literals_before[slot_only])
    has_anchor = (nearest >= 0) & (nearest < len(literals))
    starts = starts[has_anchor]
    anchors = literals[nearest[has_anchor]]
    anchored_hashes = span_hashes(
        view.tokens,
        np.minimum(starts, anchors),
        np.maximum(starts + width, anchors + 1),
    )
    in_same_text = (
        words.owners[view.firsts[starts]] == words.owners[view.firsts[anchors]]
    )
    return np.append(np.flatnonzero(~is_slot_only), starts[in_same_text]), np.append(
        hashes[~is_slot_only], anchored_hashes[in_same_text]
    )


def _is_sentence_aligned(
    words: UnicodeWords, starts: np.ndarray, width: int
) -> np.ndarray:
    """Check whether each window of ``width`` words starts and ends on a sentence or line boundary."""
    is_break = (words.kinds == NEWLINE) | (words.kinds == STOP) & (
        np.roll(words.kinds, -1) != DIGIT
    )
    boundaries = np.append(0, np.searchsorted(words.starts, np.flatnonzero(is_break)))
    return np.isin(starts, boundaries) & np.isin(starts + width, boundaries)


def _build_window_rows(
    ids: pa.Array,
    words: UnicodeWords,
    view: _TokenView,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
):
    """Build a record batch of the windows at ``starts``, dropping any that cross a text boundary."""
    slots = view.values[starts[:, None] + np.arange(width)]
    first_words = view.firsts[starts]
    last_words = view.lasts[starts + width - 1]
    text_idx = words.owners[first_words]
    columns = {
        "id": ids.take(text_idx),
        "window": hashes.view(np.int64),
        "place": starts - np.searchsorted(view.firsts, words.bounds[text_idx]),
        "first_word": first_words - words.bounds[text_idx],
        "last_word": last_words - words.bounds[text_idx],
        "start": words.starts[first_words] - words.origins[text_idx],
        "end": words.ends[last_words] - words.origins[text_idx],
        "slots": matrix_to_list_array(slots.view(np.int64)),
    }
    return pa.record_batch(columns).filter(text_idx == words.owners[last_words])


def _extract_item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = UnicodeWords(batch["text"])
        for is_template, view in (False, _literal_view(words)), (
            True,
            _template_view(words),
        ):
            text_idx = words.owners[view.firsts]
            widths = np.minimum(np.bincount(text_idx), matching.window)[text_idx]
            min_width = (
                min(matching.shortest_item, matching.window) if is_template else 1
            )
            for width in np.unique(widths[widths >= min_width]).tolist():
                starts, hashes = _anchored_windows(words, view, width)
                matches_width = widths[starts] == width
                rows = _build_window_rows(
                    batch["item_id"],
                    words,
                    view,
                    starts[matches_width],
                    hashes[matches_width],
                    width,
                )
                yield rows.append_column(
                    "is_template", pa.repeat(is_template, len(rows))
                )


def _extract_document_windows(
    matching: MatchConfig,
    widths: list[int],
    bloom: SideTable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bloom_cells = marked_cells(bloom)
    for batch in split_batches(batches):
        words = UnicodeWords(batch["text"])
        views = _literal_view(words), _template_view(words)
        for width in widths:
            is_short = width < min(matching.shortest_item, matching.window)
            for view in views[:1] if is_short else views:
                starts, hashes = _anchored_windows(words, view, width)
                hits = probe_bloom_filter(bloom_cells, hashes)
                hits = (
                    hits[_is_sentence_aligned(words, starts[hits], width)]
                    if is_short and len(hits)
                    else hits
                )
                yield _build_window_rows(
                    batch["doc_id"], words, view, starts[hits], hashes[hits], width
                )


def _union_arrays(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_consistent(bindings: Column) -> Column:
    def filter_by_type(*types: int) -> Column:
        return F.filter(
            bindings,
            lambda binding: F.pmod(binding.item_slots, 1 << _SLOT_TYPE_BITS).isin(
                *types
            ),
        )

    constrained = filter_by_type(_NAME, _UNIT)
    names = filter_by_type(_NAME)
    is_single_valued = F.size(F.array_distinct(constrained.item_slots)) == F.size(
        constrained
    )
    return is_single_valued & (F.size(F.array_distinct(names.slots)) == F.size(names))


def build_item_windows(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Build and materialise the hashed windows of every benchmark item, in both views."""
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    return stored(
        items.mapInArrow(
            partial(_extract_item_windows, matching),
            f"id long, {_WINDOWS_SCHEMA}, is_template boolean",
        )
    )


def find_shared_windows(
    docs: DataFrame, item_windows: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Join document windows to the output of ``build_item_windows`` on hash, returning one row per matching pair."""
    widths = item_windows.agg(F.collect_set(F.size("slots"))).first()[0]
    bloom = build_bloom_filter(item_windows.select("window"), _FILTER_BITS_PER_WINDOW)
    doc_windows = select_id_and_text(docs).mapInArrow(
        partial(_extract_document_windows, matching, widths, bloom),
        f"id long, {_WINDOWS_SCHEMA}",
    )
    renamed_items = item_windows.withColumnsRenamed(
        {"id": "item_id", "place": "item_place", "slots": "item_slots"}
    )
    return doc_windows.drop("first_word", "last_word").join(
        renamed_items.drop("start", "end"), "window"
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the item.

    ``matched_words`` out of ``item_words`` were matched, between code point offsets ``start`` and ``end`` of the text.
    ``reparameterised`` is true if any slot value differs from the item's.
    """
    item_windows = build_item_windows(benchmark, matching)
    shared_windows = find_shared_windows(docs, item_windows, matching)
    bindings = F.filter(
        F.arrays_zip("item_slots", "slots"), lambda binding: binding.item_slots != 0
    )
    literal_positions = F.array_compact(
        F.transform(
            "item_slots", lambda slot, i: F.when(slot == 0, F.col("item_place") + i)
        )
    )
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments = shared_windows.groupBy(
        F.col("id").alias("doc_id"), "item_id", "is_template", shift
    ).agg(
        _union_arrays(bindings).alias("bindings"),
        _union_arrays(F.sequence("first_word", "last_word")).alias("words"),
        (2 * F.size(_union_arrays(literal_positions)) >= F.max(F.size("slots"))).alias(
            "is_worded"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    valid_alignments = alignments.where(
        F.col("is_worded") & _is_consistent(F.col("bindings"))
    )
    matches = valid_alignments.groupBy("doc_id", "item_id").agg(
        F.size(_union_arrays(F.col("words"))).alias("matched_words"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max(
            F.exists("bindings", lambda binding: binding.item_slots != binding.slots)
        ).alias("reparameterised"),
    )
    item_lengths = stored(
        item_windows.groupBy("id").agg((F.max("last_word") + 1).alias("item_words"))
    )
    min_words = F.least(
        F.lit(matching.least_words), matching.least_share * F.col("item_words")
    )
    matches_with_lengths = matches.join(
        item_lengths, F.col("item_id").eqNullSafe(F.col("id"))
    ).drop("id")
    return matches_with_lengths.where(F.col("matched_words") >= min_words)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``matched_words`` and ``reparameterised`` for every row."""
    matches_by_doc = find_benchmark_matches(docs, benchmark, matching).groupBy(
        F.col("doc_id").alias("matched_id")
    )
    totals = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.sum("matched_words").alias("matched_words"),
        F.max("reparameterised").alias("reparameterised"),
    )
    joined = select_id_and_text(docs).join(
        stored(totals), F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    )
    flagged = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *totals.columns[1:],
    )
    return flagged.fillna({"n_items": 0, "matched_words": 0, "reparameterised": False})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_ids = stored(
        find_benchmark_matches(docs, benchmark, matching).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
