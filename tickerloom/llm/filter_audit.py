"""Audit how many rows each of up to five filters removes, for every permutation of the filters.

Each document is encoded as a 32-bit survival bitmask, where bit ``s`` is set if it passes every filter in subset ``s``.
Tasks compute a positional popcount with carry-save adders (Klarqvist, Muła and Lemire, 2021), which gives the
survivor counts of all subsets per part and label. All metrics for all permutations are derived from these counts, so
the texts are scanned once, and a skewed part is pre-aggregated before the shuffle.

Null texts and parts are treated as empty strings, and texts are never truncated. A null filter condition or label is
treated as false. Duplicate rows are counted separately. Empty input returns no rows. Other columns are ignored.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.steps import stored, sanitized_text
from tickerloom.llm.words import matrix_to_list_array
from tickerloom.operators.rows import compute_once
from tickerloom.operators.skew import salted_join

MAX_FILTERS = 5

_N_SUBSETS = 1 << MAX_FILTERS


def _subset_mask_without(filter_idx: int) -> int:
    return sum(
        1 << subset for subset in range(_N_SUBSETS) if not subset >> filter_idx & 1
    )


def survival_bitmask(failures: Sequence[Column]) -> Column:
    """Build a bitmask where bit ``s`` is set if the row passes every filter selected by the bits of ``s``."""
    if not 0 < len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"A survival word holds 1 to {MAX_FILTERS} filters, not {len(failures)}."
        )
    all_subsets = (1 << _N_SUBSETS) - 1
    masks = [
        F.when(fails, _subset_mask_without(i)).otherwise(all_subsets)
        for i, fails in enumerate(failures)
    ]
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), masks)


def positional_popcount(
    groups: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct groups and, for each, the number of 32-bit masks that have each bit set.

    A carry-save adder reduces three masks of the same group and weight to a sum of that weight and a carry of twice
    the weight. At most two masks remain per group and weight, and only those are unpacked.
    """
    keys = groups.astype(np.int64) << 6
    masks = masks.astype(np.uint32)
    while True:
        order = np.argsort(keys, kind="stable")
        keys, masks = keys[order], masks[order]
        triple_ends = np.flatnonzero(
            (np.arange(len(keys)) - np.searchsorted(keys, keys)) % 3 == 2
        )
        if not len(triple_ends):
            break
        first = masks[triple_ends - 2]
        second = masks[triple_ends - 1]
        third = masks[triple_ends]
        masks[triple_ends - 2], masks[triple_ends - 1] = (
            first ^ second ^ third,
            first & second | (first ^ second) & third,
        )
        keys[triple_ends - 1] += 1
        keys = np.delete(keys, triple_ends)
        masks = np.delete(masks, triple_ends)
    bits = masks[:, None] >> np.arange(_N_SUBSETS) & 1
    distinct_groups, starts = np.unique(keys >> 6, return_index=True)
    return distinct_groups, np.add.reduceat(bits << (keys & 63)[:, None], starts)


def _count_batch_survivors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parts = batch["part"].dictionary_encode()
        label_flags = np.array(batch.columns[2:], bool)
        label_idx, row_idx = np.nonzero(label_flags)
        groups = (
            parts.indices.to_numpy()[row_idx].astype(np.int64) * len(label_flags)
            + label_idx
        )
        distinct_groups, counts = positional_popcount(
            groups, batch["word"].to_numpy()[row_idx]
        )
        survivors = np.zeros(
            (len(parts.dictionary) * len(label_flags), _N_SUBSETS), np.int64
        )
        survivors[distinct_groups] = counts
        by_part = survivors.reshape(len(parts.dictionary), -1)
        yield pa.record_batch(
            {"part": parts.dictionary, "survivors": matrix_to_list_array(by_part)}
        )


def count_subset_survivors(
    df: DataFrame, failures: Sequence[Column], part: Column, labels: Sequence[Column]
) -> DataFrame:
    """Count the rows in each ``part`` that pass each of the 32 filter subsets.

    The ``survivors`` array contains 32 counts for all rows, followed by 32 for each label.
    """
    label_flags = [
        label.eqNullSafe(True).alias(f"label_{i}")
        for i, label in enumerate([F.lit(True), *labels])
    ]
    part_col = F.coalesce(part.cast("string"), F.lit("")).alias("part")
    masks = df.select(part_col, survival_bitmask(failures).alias("word"), *label_flags)
    partial_counts = masks.mapInArrow(
        _count_batch_survivors, "part string, survivors array<long>"
    )
    totals = (
        partial_counts.select("part", F.posexplode("survivors"))
        .groupBy("part", "pos")
        .agg(F.sum("col").alias("total"))
    )
    sorted_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))
    return totals.groupBy("part").agg(sorted_totals["total"].alias("survivors"))


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return audit metrics per ``part``, ``filter_order`` and ``step``, given each filter's failure condition.

    ``kept`` counts the rows remaining after the step, and ``removed`` those it drops. ``redundant`` counts rows that
    fail the step's filter but were dropped earlier, and ``unique_fails`` those that fail only this filter.
    ``<label>_lost`` counts removed rows with that label. ``shapley`` is the number of rows the filter removes, summed
    over all permutations (its unnormalised Shapley value).
    """
    names, labels = list(failures), labels or {}
    n_filters = len(names)
    all_filters = (1 << len(names)) - 1
    orders = {
        "".join(order): [1 << names.index(name) for name in order]
        for order in permutations(names)
    }
    orders_sql = ", ".join(
        f"array({', '.join(map(str, bits))})" for bits in orders.values()
    )
    counts = count_subset_survivors(
        df, list(failures.values()), part, list(labels.values())
    )
    counts_by_order = counts.select(
        "*", F.posexplode(F.expr(f"array({orders_sql})")).alias("order_no", "bits")
    )
    steps = counts_by_order.select("*", F.posexplode("bits").alias("earlier", "bit"))
    steps = steps.withColumn(
        "before",
        F.expr("aggregate(slice(bits, 1, earlier), 0, (so_far, one) -> so_far + one)"),
    )

    def build_removed_sql(applied: str, label_idx: int = 0) -> str:
        return f"(survivors[{label_idx * _N_SUBSETS} + {applied}] - survivors[{label_idx * _N_SUBSETS} + ({applied} | bit)])"

    def count_permutations(applied: int) -> int:
        return math.factorial(applied.bit_count()) * math.factorial(
            n_filters - 1 - applied.bit_count()
        )

    metrics = {
        "step": "earlier + 1",
        "kept": "survivors[before | bit]",
        "removed": build_removed_sql("before"),
        "redundant": f"{build_removed_sql('0')} - {build_removed_sql('before')}",
        "unique_fails": build_removed_sql(f"({all_filters} - bit)"),
        **{
            f"{name}_lost": build_removed_sql("before", i)
            for i, name in enumerate(labels, 1)
        },
        "shapley": " + ".join(
            f"{count_permutations(applied)} * {build_removed_sql(str(applied))}"
            for applied in range(all_filters)
        ),
    }
    order = F.get(F.lit(list(orders)), "order_no").alias("filter_order")
    return steps.select(
        "part", order, *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def flag_text_failures(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and failure flags for five common text filters.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 2% of the characters are A to Z.
    D: contains any of ``#$%&*|``. E: exact duplicate of a text with a smaller ``doc_id``. Rows tied for the smallest
    id all pass E, as do rows with a null id.
    """
    text = F.col("text")
    n_words = F.size("words").cast("bigint")
    digest = F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)).alias(
        "digest"
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "source", digest, sanitized_text().alias("text")
    )
    failures = {
        "A": n_words < 200,
        "B": 2 * F.size(F.array_distinct("words")).cast("bigint") < n_words,
        "C": 50 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > F.length(text),
        "D": F.greatest(*(text.contains(char) for char in "#$%&*|")),
    }
    with_words = compute_once(
        texts, "words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    flagged = stored(with_words.withColumns(failures).drop("text", "words"))
    # Include doc_id in the join key so that duplicates of one text are not all shuffled to the same task.
    first_occurrences = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    joined = salted_join(flagged, first_occurrences, ["doc_id", "digest"], "left")
    is_duplicate = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return joined.select("doc_id", "source", *failures, is_duplicate.alias("E"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` on ``flag_text_failures`` per ``source``, with ``good_lost`` and ``toxic_lost`` counts.

    A document is good or toxic if any ``labels`` row with its id has ``quality`` or ``toxic`` equal to 1, respectively.
    """
    label_columns = {"good": "quality", "toxic": "toxic"}
    doc_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    doc_labels = doc_labels.agg(
        *(
            F.max(F.col(column) == 1).alias(name)
            for name, column in label_columns.items()
        )
    )
    joined = salted_join(
        flag_text_failures(docs),
        doc_labels,
        ["doc_id"],
        "left",
        docs.select(F.col("doc_id").cast("bigint")),
    )
    failures, label_flags = (
        {name: F.col(name) for name in names} for names in ("ABCDE", label_columns)
    )
    return audit_filters(joined, failures, F.col("source"), label_flags)
