"""A word language model in the form of a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A state is a context of up to ``depth`` words, and its parent is that context without its oldest word. The root uses
unigram counts with add-one smoothing. Every other state discounts each next-token count by one and assigns the freed
probability mass to its parent's distribution. A frequent context is retained if its distribution diverges from its
parent's, or if a longer context that ends in it does. A token is scored by the longest retained context before it.

States, next-token counts and vocabulary all grow with the corpus, so they stay in DataFrames, built one depth at a
time. A context and its next token form a phrase (n-gram), and the frequent phrases of one depth are the contexts of the
next. Because a log probability is a sum over the state and its ancestors, scoring is one join of a text's phrases with
a weights table. The most frequent phrases are looked up map-side, which keeps hot keys out of the shuffle.

Counting shuffles at most one entry per token at a time. In scoring, a larger model matches more phrases per token and
resolves fewer of them map-side. The join therefore splits the key range into enough passes to keep each shuffle
proportional to the input. Each pass has its own lookup table and Bloom filter, and deletes its files before the next.

Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended per text. Tokens are compared by
64-bit hash. A null text is treated as empty, and texts are never truncated. Training does not deduplicate rows.
Scoring an empty DataFrame returns no rows. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.llm.bloom import build_bloom_filter, marked_cells, probe_bloom_filter
from tickerloom.llm.buckets import (
    PACKED_SCHEMA,
    concat_in_chunks,
    pack_buckets,
    unpack_buckets,
)
from tickerloom.llm.side_files import SideTable, write_side_table
from tickerloom.llm.steps import (
    select_id_and_text,
    select_most_frequent,
    stored,
    sanitized_text,
)
from tickerloom.llm.words import (
    whitespace_word_hashes,
    mix64,
    split_batches,
    factorize_with_counts,
)
from tickerloom.session import get_materialization_dir, scratch, get_shuffle_partitions

LOCAL_KEYS = 1_000_000

_END = 1
_ROOT = 0
_TOKENS_PER_BUCKET = 1 << 20
_KEYS_PER_BUCKET = 1 << 18
_KEYS_PER_READER = 1 << 20
_SCORE_BATCH_BYTES = 1 << 20
_FILTER_BITS_PER_KEY = 8
_FILTER_FALSE_POSITIVE_RATE = 0.05
# Budget for shuffled weight lookups in one pass. A key and its result take about 20 bytes.
_LOOKUPS_PER_TOKEN = 0.5
_CONTEXT_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Record types of the packed rows used in scoring, in the order a task must process them.
_WEIGHTS, _ASKED_KEYS, _PARTIAL_SUMS = range(3)

_Batches = Iterator[pa.RecordBatch]


class GrowthConfig(NamedTuple):
    """Thresholds that control which contexts the tree retains."""

    depth: int = 3
    least_count: int = 20
    """Minimum number of occurrences of a context, regardless of corpus size."""
    least_divergence: float = 0.02
    """Minimum KL divergence from the parent. Its total over all occurrences must also reach one nat per stored phrase."""


class SuffixTree(NamedTuple):
    """A fitted model."""

    states: DataFrame
    """One row per ``context`` hash, including the root: ``parent``, ``depth`` and ``backoff``, the parent's share."""
    weights: DataFrame
    """Per phrase ``key``: ``count``, its additive log10 ``weight`` and, for unigrams, the root's contribution ``base``.

    A phrase that is also a state has a second row for its backoff. Weights with the same key are summed.
    """
    depth: int
    n_tokens: int
    n_words: int


class _Level(NamedTuple):
    """The frequent contexts at one depth and the repeated phrases that extend them."""

    states: DataFrame
    phrases: DataFrame


class _KeyRange(NamedTuple):
    """The inclusive key range of one scoring pass."""

    first: int
    last: int

    def holds(self, keys: np.ndarray | Column) -> np.ndarray | Column:
        return (keys >= self.first) & (keys <= self.last)


def _sum_occurrences(phrases: DataFrame, name: str = "count") -> int:
    return phrases.agg(F.sum(name)).first()[0] or 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = whitespace_word_hashes(texts)
    return np.insert(hashes.view(np.int64), offsets[1:], _END), np.diff(offsets) + 1


def _token_chunks(batches: _Batches) -> Iterator[np.ndarray]:
    """Yield the tokens of whole texts in chunks large enough to benefit from pre-aggregation."""
    return concat_in_chunks(
        _tokens(batch["text"])[0] for batch in split_batches(batches)
    )


def _phrase_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute phrase keys from the keys of their contexts (last token dropped) and suffixes (first token dropped)."""
    # Both inputs are already well-mixed hashes, so one mixing round is enough.
    keys = contexts.view(np.uint64) * _CONTEXT_FACTOR + suffixes.view(np.uint64)
    return (keys ^ keys >> 32).view(np.int64)


def _iter_phrase_keys(
    tokens: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from the root, yield the key of the phrase ending at each position and whether it can extend left.

    An end token also marks the start of a text.
    """
    keys = tokens
    can_extend = np.ones(len(tokens), bool)
    yield keys, can_extend
    for depth in range(1, max_depth + 1):
        keys = _phrase_keys(np.roll(keys, 1), keys)
        can_extend = can_extend & np.roll(tokens != _END, depth)
        yield keys, can_extend


def _count_words(n_buckets: int, batches: _Batches) -> _Batches:
    for tokens in _token_chunks(batches):
        keys, counts = np.unique(tokens, return_counts=True)
        yield pack_buckets(np.stack([keys, counts]), keys % n_buckets)


def _sum_word_counts(bucket: pa.Table) -> pa.Table:
    keys, counts = np.hstack(list(unpack_buckets(bucket["packed"], 2)))
    group_ids, _, unique_idx = factorize_with_counts(keys)
    return pa.table(
        {
            "key": keys[unique_idx],
            "count": np.bincount(group_ids, counts).astype(np.int64),
        }
    )


def _count_followers(
    depth: int, filters: list[SideTable], n_buckets: int, batches: _Batches
) -> _Batches:
    """Count phrases, skipping those that the Bloom filters show to have a rare context or a suffix seen only once."""
    frequent_filter, repeated_filter = map(marked_cells, filters)
    for tokens in _token_chunks(batches):
        keys, can_extend = list(_iter_phrase_keys(tokens, depth - 1))[-1]
        positions = np.flatnonzero(can_extend)
        positions = positions[probe_bloom_filter(frequent_filter, keys[positions - 1])]
        positions = positions[probe_bloom_filter(repeated_filter, keys[positions])]
        contexts = keys[positions - 1]
        suffixes = keys[positions]
        keys = _phrase_keys(contexts, suffixes)
        _, counts, unique_idx = factorize_with_counts(keys)
        yield pack_buckets(
            np.stack([contexts[unique_idx], suffixes[unique_idx], counts]),
            keys[unique_idx] % n_buckets,
        )


def _sum_repeated_phrases(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's phrase counts. Phrases seen once are dropped because discounting reduces their count to zero."""
    contexts, suffixes, counts = np.hstack(list(unpack_buckets(bucket["packed"], 3)))
    group_ids, _, unique_idx = factorize_with_counts(_phrase_keys(contexts, suffixes))
    counts = np.bincount(group_ids, counts).astype(np.int64)
    repeated_idx = unique_idx[counts > 1]
    return pa.table(
        {
            "context": contexts[repeated_idx],
            "suffix": suffixes[repeated_idx],
            "count": counts[counts > 1],
        }
    )


def _group_by_bucket(bucketed: DataFrame, n_buckets: int) -> GroupedData:
    """Group with one bucket per partition. Hash partitioning would give some tasks several buckets and others none."""
    return bucketed.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _build_next_level(
    texts: DataFrame,
    n_tokens: int,
    prev_phrases: DataFrame,
    depth: int,
    config: GrowthConfig,
    output_dir: str,
) -> _Level:
    """Build the next level, with each next token's probability in its state (``chance``) and parent (``parent_chance``)."""

    @F.arrow_udf("long")
    def hash_phrase(contexts: pa.Array, suffixes: pa.Array) -> pa.Array:
        return pa.array(_phrase_keys(contexts.to_numpy(), suffixes.to_numpy()))

    repeated = prev_phrases.where("count > 1")
    frequent = repeated.where(F.col("count") >= config.least_count)
    filters = [
        build_bloom_filter(phrases.select("key"), _FILTER_BITS_PER_KEY)
        for phrases in (frequent, repeated)
    ]
    n_counted = min(
        _sum_occurrences(frequent) + int(_FILTER_FALSE_POSITIVE_RATE * n_tokens),
        n_tokens,
    )
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), n_counted // _TOKENS_PER_BUCKET
    )
    grouped = _group_by_bucket(
        texts.mapInArrow(
            partial(_count_followers, depth, filters, n_buckets), PACKED_SCHEMA
        ),
        n_buckets,
    )
    counts = stored(
        grouped.applyInArrow(
            _sum_repeated_phrases, "context long, suffix long, count long"
        )
    )

    discounted = counts.groupBy("context").agg(F.sum(F.col("count") - 1).alias("kept"))
    states = frequent.selectExpr(
        "key AS context", "suffix AS parent", "count AS total"
    ).join(discounted, "context")
    states = states.selectExpr(
        "context", "parent", f"{depth} AS depth", "1 - kept / total AS backoff", "total"
    )
    states = stored(states, output_dir)

    parents = repeated.selectExpr("key AS suffix", "chance AS parent_chance")
    joined = counts.join(parents, "suffix").join(states.hint("shuffle_hash"), "context")
    joined = joined.withColumn("key", hash_phrase("context", "suffix"))
    prob = (
        (F.col("count") - 1) / F.col("total")
        + F.col("backoff") * F.col("parent_chance")
    ).alias("chance")
    # The suffix is only needed later for phrases frequent enough to become contexts.
    suffix = F.when(F.col("count") >= config.least_count, F.col("suffix")).alias(
        "suffix"
    )
    return _Level(
        states,
        stored(
            joined.select("key", "context", suffix, "count", prob, "parent_chance"),
            output_dir,
        ),
    )


def _select_retained_states(
    level: _Level, children: DataFrame, config: GrowthConfig, output_dir: str
) -> DataFrame:
    """Return the level's states that pass the divergence test or have a child in ``children``."""
    stats = level.phrases.groupBy("context").agg(
        F.sum(F.col("chance") * F.log(F.col("chance") / F.col("parent_chance"))).alias(
            "gain"
        ),
        F.sum("parent_chance").alias("listed"),
        F.count("*").alias("n_listed"),
    )
    parents = children.selectExpr("parent AS context", "true AS has_child").distinct()
    divergence = F.col("gain") + F.col("backoff") * (1 - F.col("listed")) * F.log(
        "backoff"
    )
    diverges = (divergence >= config.least_divergence) & (
        divergence * F.col("total") >= F.col("n_listed")
    )
    candidates = level.states.join(stats, "context").join(parents, "context", "left")
    return stored(
        candidates.where(diverges | F.col("has_child")).select(children.columns),
        output_dir,
    )


def _prune_tree(
    words: DataFrame, levels: list[_Level], config: GrowthConfig, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Prune bottom-up and return the retained states and their phrase weights, materialized in ``output_dir``."""
    root = words.sparkSession.sql(
        f"SELECT {_ROOT}L AS context, {_ROOT}L AS parent, 0 AS depth, 1D AS backoff"
    )
    states = root
    retained = root.limit(0)
    level_weights = []
    root_weights = words.selectExpr(
        "key", "count", "log10(count + 1) AS weight", "log10(count + 1) AS base"
    )
    for level in reversed(levels):
        retained = _select_retained_states(level, retained, config, output_dir)
        states = states.union(retained)
        phrases = level.phrases.join(retained.hint("shuffle_hash"), "context")
        weights = phrases.selectExpr(
            "key", "count", "log10(chance / (backoff * parent_chance)) AS weight"
        )
        # Every occurrence of a context precedes a token, so its backoff weight can be stored under its own phrase key.
        contexts = level.states.join(retained, "context", "left_semi")
        weights = weights.union(
            contexts.selectExpr("context", "total", "log10(backoff)")
        )
        level_weights.append(
            stored(weights.withColumn("base", F.lit(None).cast("double")), output_dir)
        )
    return states, reduce(
        DataFrame.union, [*level_weights, stored(root_weights, output_dir)]
    )


def fit_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Fit a model on the ``text`` column. A model fitted on no rows assigns every text probability 1.

    Only the model's tables remain in the shared directory. Each depth's raw counts are deleted once its level is built.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    model_dir = get_materialization_dir(spark)
    with scratch(spark) as level_dir:
        n_buckets = max(get_shuffle_partitions(spark), texts.rdd.getNumPartitions())
        bucketed = texts.mapInArrow(partial(_count_words, n_buckets), PACKED_SCHEMA)
        words = stored(
            _group_by_bucket(bucketed, n_buckets).applyInArrow(
                _sum_word_counts, "key long, count long"
            )
        )
        n_tokens, n_words = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()

        levels = []
        unigram_prob = (F.col("count") + 1) / (n_tokens + n_words + 1)
        phrases = words.withColumns({"suffix": F.lit(_ROOT), "chance": unigram_prob})
        for depth in range(1, config.depth + 1):
            with scratch(spark):
                levels.append(
                    _build_next_level(
                        texts, n_tokens, phrases, depth, config, level_dir
                    )
                )
            phrases = levels[-1].phrases
        return SuffixTree(
            *_prune_tree(words, levels, config, model_dir),
            config.depth,
            n_tokens,
            n_words,
        )


def _weight_entries(weights: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack each row's key with the int64 bit patterns of its base (0 except for unigrams) and weight."""
    return np.stack(
        [
            np.asarray(weights[name].fill_null(0)).view(np.int64)
            for name in ("key", "base", "weight")
        ]
    )


def _index_weights(entries: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    codes, keys = pd.factorize(entries[0])
    return pd.Index(keys), np.array(
        [np.bincount(codes, values) for values in entries[1:].view(np.float64)],
        np.float64,
    )


def _pack_by_bucket(kind: int, entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash entries into buckets by their first field (a phrase key or document id) and tag them with ``kind``."""
    batch = pack_buckets(
        entries, mix64(entries[0].view(np.uint64)).view(np.int64) % n_buckets
    )
    return batch.append_column("kind", pa.array(np.full(len(batch), kind, np.int32)))


def _bucket_weights(n_buckets: int, batches: _Batches) -> _Batches:
    return (
        _pack_by_bucket(_WEIGHTS, entries, n_buckets)
        for entries in concat_in_chunks(map(_weight_entries, batches))
    )


def _sums(
    doc_keys: np.ndarray, lengths: np.ndarray, doc_idx: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Aggregate per document key (id, null flag): token count, known-token count and the bit patterns of both scores."""
    n_known = np.bincount(doc_idx.compress(weights[0] > 0), minlength=len(lengths))
    scores = [
        np.bincount(doc_idx, values, len(lengths)).astype(float).view(np.int64)
        for values in weights
    ]
    return np.vstack([doc_keys, lengths, n_known, *scores])


def _candidate_phrases(
    tokens: np.ndarray, max_depth: int, state_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and positions by depth: all unigrams, then the phrases that may be a state or extend one.

    There are far fewer states than phrases, so their Bloom filter stays selective when the phrase filter is saturated.
    """
    is_valid = follows_state = is_state = np.ones(len(tokens), bool)
    for depth, (keys, can_extend) in enumerate(_iter_phrase_keys(tokens, max_depth)):
        parents = np.flatnonzero(is_state)
        is_state = np.zeros(len(tokens), bool)
        if depth < max_depth:
            is_state[parents[probe_bloom_filter(state_filter, keys[parents])]] = True
        positions = np.flatnonzero(is_valid & (follows_state | is_state))
        yield keys[positions], positions
        is_valid = can_extend
        follows_state = np.roll(is_state, 1)


def _compute_partial_scores(
    depth: int,
    own: _KeyRange,
    common: SideTable,
    filters: list[SideTable],
    n_buckets: int,
    texts: _Batches,
) -> _Batches:
    """Yield each text's map-side partial sums for this pass, and the keys that still need a shuffled lookup."""
    (local_keys, local_weights), partial_sums = (
        _index_weights(_weight_entries(common.read())),
        [],
    )
    state_filter, phrase_filter = map(marked_cells, filters)

    def score_locally(batch: pa.RecordBatch) -> np.ndarray:
        ids, (tokens, lengths) = batch["doc_id"], _tokens(batch["text"])
        keys, positions = map(
            np.concatenate, zip(*_candidate_phrases(tokens, depth, state_filter))
        )
        selected = np.flatnonzero(own.holds(keys))
        selected = selected[probe_bloom_filter(phrase_filter, keys[selected])]
        keys = keys[selected]
        doc_idx = np.repeat(np.arange(len(ids)), lengths)[positions[selected]]
        weight_idx = local_keys.get_indexer(keys)
        doc_keys = np.stack([ids.fill_null(0), ids.is_null()])
        hits = np.flatnonzero(weight_idx >= 0)
        misses = np.flatnonzero(weight_idx < 0)
        partial_sums.append(
            _sums(
                doc_keys,
                lengths,
                doc_idx[hits],
                local_weights.take(weight_idx[hits], axis=1),
            )
        )
        return np.vstack([keys[misses], doc_keys.take(doc_idx[misses], axis=1)])

    for lookups in concat_in_chunks(
        map(score_locally, split_batches(texts, _SCORE_BATCH_BYTES))
    ):
        yield _pack_by_bucket(_ASKED_KEYS, lookups, n_buckets)
        yield _pack_by_bucket(_PARTIAL_SUMS, np.hstack(partial_sums), n_buckets)
        partial_sums.clear()


def _look_up_weights(batches: _Batches) -> Iterator[np.ndarray]:
    """Yield one bucket's partial sums per document. Weights arrive first, so any number of lookups can be streamed."""
    weight_chunks = [np.empty((3, 0), np.int64)]
    keys = None
    for batch in batches:
        weights, lookups, partial_sums = (
            batch["packed"].filter(batch["kind"].to_numpy() == kind)
            for kind in range(3)
        )
        weight_chunks += unpack_buckets(weights, 3)
        if keys is None and len(lookups):
            keys, values = _index_weights(np.hstack(weight_chunks))
        for entries in concat_in_chunks(unpack_buckets(lookups, 3)):
            rows = keys.get_indexer(entries[0])
            doc_keys = entries[1:].compress(rows >= 0, axis=1)
            matched = values.take(rows[rows >= 0], axis=1)
            is_new_doc = np.diff(doc_keys, prepend=-1).any(axis=0)
            yield _sums(
                doc_keys.compress(is_new_doc, axis=1),
                np.zeros(is_new_doc.sum(), np.int64),
                is_new_doc.cumsum() - 1,
                matched,
            )
        yield from unpack_buckets(partial_sums, 6)


def _bucket_partial_sums(n_buckets: int, batches: _Batches) -> _Batches:
    return (
        _pack_by_bucket(_PARTIAL_SUMS, entries, n_buckets)
        for entries in concat_in_chunks(_look_up_weights(batches))
    )


def _sum_document_scores(batches: _Batches) -> _Batches:
    """Aggregate one bucket's partial sums by document."""
    totals = pd.DataFrame()
    for entries in concat_in_chunks(
        chunk for batch in batches for chunk in unpack_buckets(batch["packed"], 6)
    ):
        partial_sums = pd.DataFrame(
            dict(enumerate([*entries[:4], *entries[4:].view(np.float64)]))
        )
        totals = (
            pd.concat([totals, partial_sums])
            .groupby([0, 1], as_index=False, sort=False)
            .sum()
        )
    if len(totals):
        ids, is_null, *sums = (totals[column].to_numpy() for column in totals)
        yield pa.record_batch(
            [pa.array(ids, mask=is_null > 0), *sums],
            [field.split()[0] for field in _SCORES_SCHEMA.split(",")],
        )


def _plan_passes(model: SuffixTree, local_keys: int) -> list[_KeyRange]:
    """Split the key space into equal ranges, one per pass, assuming the input resembles the training data.

    The number of passes is capped because less than a bucket of keys does not justify a separate pass.
    """
    hot_keys = select_most_frequent(
        model.weights.selectExpr("count", "count AS uses"), local_keys
    )
    lookup_rate = (
        _sum_occurrences(model.weights) - _sum_occurrences(hot_keys, "uses")
    ) / max(model.n_tokens, 1)
    n_passes = max(
        min(
            math.ceil(lookup_rate / _LOOKUPS_PER_TOKEN),
            model.weights.count() // _KEYS_PER_BUCKET,
        ),
        1,
    )
    bounds = [(i << 64) // n_passes - (1 << 63) for i in range(n_passes + 1)]
    return [_KeyRange(start, stop - 1) for start, stop in pairwise(bounds)]


def _score_pass(
    texts: DataFrame,
    model: SuffixTree,
    state_filter: SideTable,
    own: _KeyRange,
    local_keys: int,
) -> DataFrame:
    """Return each document's full token count, with its other sums restricted to the key range ``own``."""
    weights = model.weights.where(own.holds(F.col("key")))
    schema = f"{PACKED_SCHEMA}, kind int"
    n_keys = weights.count()
    n_buckets = max(texts.rdd.getNumPartitions(), n_keys // _KEYS_PER_BUCKET + 1)
    weights = weights.coalesce(n_keys // _KEYS_PER_READER + 1)
    hot_weights = write_side_table(
        select_most_frequent(weights, local_keys).repartition(1)
    )
    filters = [
        state_filter,
        build_bloom_filter(weights.select("key"), _FILTER_BITS_PER_KEY),
    ]
    map_output = texts.mapInArrow(
        partial(
            _compute_partial_scores, model.depth, own, hot_weights, filters, n_buckets
        ),
        schema,
    )
    combined = map_output.union(
        weights.drop("count").mapInArrow(partial(_bucket_weights, n_buckets), schema)
    )
    sorted_by_kind = combined.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        "kind"
    )
    partial_sums = sorted_by_kind.mapInArrow(
        partial(_bucket_partial_sums, n_buckets), schema
    )
    return partial_sums.repartitionById(n_buckets, "bucket").mapInArrow(
        _sum_document_scores, _SCORES_SCHEMA
    )


def score_texts(
    docs: DataFrame, model: SuffixTree, local_keys: int = LOCAL_KEYS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities for each ``doc_id``.

    ``base_score`` uses only the root and ``score`` uses the whole tree. Rows with the same id, including null, are
    summed as one document. ``local_keys`` limits the map-side lookup table each task loads and does not affect results.
    The texts are scanned once per pass, and only their sums remain in the shared directory.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    pass_scores = []
    output_dir = get_materialization_dir(spark)
    with scratch(spark):
        state_filter = build_bloom_filter(
            model.states.select("context"), _FILTER_BITS_PER_KEY
        )
        for key_range in _plan_passes(model, local_keys):
            with scratch(spark):
                pass_scores.append(
                    stored(
                        _score_pass(texts, model, state_filter, key_range, local_keys),
                        output_dir,
                    )
                )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_known", "base_score", "score"))
    totals = (
        reduce(DataFrame.union, pass_scores)
        .groupBy("doc_id")
        .agg(F.max("n_tokens").alias("n_tokens"), *sum_exprs)
    )
    log_normalizer = F.col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)
    return totals.withColumns(
        {name: F.col(name) - log_normalizer for name in ("base_score", "score")}
    )
