"""Toxicity scoring based on the clauses that match a grammar of abusive language.

Words are mapped to grammar symbols by a short English lexicon, and by insults and insult prefixes learnt from labelled
documents in any language. Logistic regression converts the clause weights into a probability. Scores depend only on the
text. A clause ends at sentence-ending punctuation, a semicolon or a blank line, but not at a line wrap. A quotation can
span clauses if it is closed within its paragraph.

Rows are scored independently, so duplicates get identical results, and ids and other columns may hold anything. A null
or empty text scores like any non-abusive text. Texts are never truncated. Without labelled documents, only the lexicon
and default coefficients are used. Ties between terms go to the shorter term, then the lower hash. An empty DataFrame
stays empty. An input column with the same name as an output column is overwritten.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import logistic
from tickerloom.llm.grammar import (
    CONTRAST,
    COPULA,
    INSULT,
    LIMITER,
    NEGATOR,
    OTHER,
    PAUSE,
    QUOTE,
    REPORTER,
    SPEAKER,
    TARGET,
    THIRD_PARTY,
    THREAT,
    Grammar,
)
from tickerloom.llm.segments import shingle_sets
from tickerloom.llm.steps import (
    select_id_and_text,
    select_valid_labels,
    sample_labelled_rows,
    stored,
    sanitized_text,
)
from tickerloom.llm.words import (
    NEWLINE,
    STOP,
    UnicodeWords,
    mix64,
    lengths_to_offsets,
    unicode_word_hashes,
    slice_texts,
    split_batches,
    factorize_with_counts,
)
from tickerloom.operators.rows import earliest

MAX_LABELLED = 20_000
THRESHOLD = 0.7

# English words by their role in an abusive clause. Words are split at apostrophes, which leaves "t", "s" and "re".
# "your" is a third party because what follows it is someone or something other than the addressee.
_WORDS_BY_SYMBOL = {
    INSULT: """asshole assholes bastard bastards bitch clown clowns cretin dimwit disgusting dumb dumbass idiot idiotic
        idiots imbecile jerk loser losers lowlife moron moronic morons pathetic scum scumbag stupid trash vermin
        worthless""",
    THREAT: "destroy hurt kill murder punch shoot slap stab strangle torture",
    TARGET: "you yourself yourselves",
    THIRD_PARTY: "he him she her they them everyone people men women foreigners immigrants refugees your yours",
    SPEAKER: "i we",
    COPULA: "is are was were s re",
    NEGATOR: "not never nobody neither nor cannot t",
    LIMITER: "only just merely",
    CONTRAST: "but however although",
    REPORTER: "accused alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
}
_QUOTATION_MARKS = [ord(mark) for mark in '"“”„«»']
_PAUSE_MARKS = [ord(mark) for mark in ",:–—"]

# Logistic intercept, then coefficients for the weight per hundred words and the weight beyond one isolated insult.
_DEFAULT_CURVE_WEIGHTS = (-4.0, 1.0, 6.0)
_CURVE_PENALTY = 0.2

# A term is either a whole word, denoted by length 0, or a word prefix of the given length.
_TERM_LENGTHS = (0, 4, 5, 6, 7, 8)
_MIN_PRECISION = 0.7
# The cap on distinct words one text contributes to a term, and the number of abusive words that explain a toxic label.
_MAX_WORDS_PER_TEXT = 3
_SUFFICIENT_WORD_COUNT = 10

_CLAUSE_FIELDS = ["start", "end", "weight"]


class ToxicityModel(NamedTuple):
    """The hashes of the learnt insults by term length, and the logistic regression coefficients."""

    insults: dict[int, np.ndarray]
    curve: np.ndarray


UNTRAINED_MODEL = ToxicityModel({}, np.array(_DEFAULT_CURVE_WEIGHTS))


def _extract_terms(
    words: UnicodeWords, word_idx: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and term hashes of the selected words that are long enough for a term of ``length``."""
    if not length:
        return word_idx, words.hashes[word_idx].view(np.int64)
    word_idx = word_idx[words.ends[word_idx] - words.starts[word_idx] >= length]
    return word_idx, words.hash_between(
        words.starts[word_idx], words.starts[word_idx] + length
    ).view(np.int64)


def _paragraph_ends(words: UnicodeWords) -> np.ndarray:
    """Return the position after each blank line and each text."""
    newlines = np.flatnonzero(words.letters == ord("\n"))
    is_blank = (
        np.maximum.reduceat(words.kinds, np.append(0, newlines[:-1] + 1)) <= NEWLINE
    )
    return np.union1d(newlines[is_blank] + 1, words.origins[1:])


def _is_quoted(
    positions: np.ndarray, quote_positions: np.ndarray, paragraph_ends: np.ndarray
) -> np.ndarray:
    """Return whether each position lies between an opening and a closing quotation mark in its paragraph."""
    n_quotes = np.searchsorted(quote_positions, np.append(0, paragraph_ends))
    paragraph_idx = paragraph_ends.searchsorted(positions + 1)
    n_before = np.searchsorted(quote_positions, positions)
    return ((n_before - n_quotes[paragraph_idx]) % 2 == 1) & (
        n_before < n_quotes[paragraph_idx + 1]
    )


class _ClauseScorer:
    """Splits texts into clauses and applies the grammar to those that contain an insult or a threat verb."""

    def __init__(self, insults: dict[int, np.ndarray]):
        self._grammar = Grammar()
        self._insults = {length: pd.Index(terms) for length, terms in insults.items()}
        self._listed = pd.Index(
            np.concatenate(
                [unicode_word_hashes(words) for words in _WORDS_BY_SYMBOL.values()]
            )
        )
        self._symbols = np.append(
            np.repeat(
                list(_WORDS_BY_SYMBOL),
                [len(words.split()) for words in _WORDS_BY_SYMBOL.values()],
            ),
            OTHER,
        )

    def _tokens(self, words: UnicodeWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the grammar symbol and position of every word, quotation mark and pause mark."""
        symbols = self._symbols[self._listed.get_indexer(words.hashes)]
        unmatched_idx = np.flatnonzero(symbols == OTHER)
        for length, insult_hashes in self._insults.items():
            word_idx, terms = _extract_terms(words, unmatched_idx, length)
            symbols[word_idx[insult_hashes.get_indexer(terms) >= 0]] = INSULT
        marks = np.flatnonzero(
            np.isin(words.letters, _QUOTATION_MARKS + _PAUSE_MARKS, kind="sort")
        )
        insert_idx = np.searchsorted(words.starts, marks)
        is_pause = np.isin(words.letters[marks], _PAUSE_MARKS)
        return np.insert(
            symbols, insert_idx, np.where(is_pause, PAUSE, QUOTE)
        ), np.insert(words.starts, insert_idx, marks)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the logistic regression features and matched clauses for each text."""
        words = UnicodeWords(texts)
        symbols, positions = self._tokens(words)
        paragraph_ends = _paragraph_ends(words)
        is_terminator = (words.kinds == STOP) | (words.letters == ord(";"))
        bounds = np.append(
            0, np.union1d(np.flatnonzero(is_terminator) + 1, paragraph_ends)
        )
        candidates = np.unique(
            np.searchsorted(
                bounds, positions[(symbols == INSULT) | (symbols == THREAT)], "right"
            )
        )
        starts = bounds[candidates - 1]
        ends = bounds[candidates] - 1
        spans = zip(
            np.searchsorted(positions, starts).tolist(),
            np.searchsorted(positions, ends).tolist(),
        )
        quoted = _is_quoted(
            starts, positions[symbols == QUOTE], paragraph_ends
        ).tolist()
        sequences = (
            [QUOTE] * in_quote + symbols[start:stop].tolist()
            for in_quote, (start, stop) in zip(quoted, spans)
        )
        weights = np.array([self._grammar.weigh(clause) for clause in sequences])

        starts = starts[weights > 0]
        ends = ends[weights > 0]
        weights = weights[weights > 0]
        text_idx = np.searchsorted(words.origins, starts, "right") - 1
        totals = np.bincount(text_idx, weights, len(texts))
        text_offsets = words.origins[text_idx]
        features = np.log1p(
            [100 * totals / np.maximum(words.counts, 100), np.maximum(totals - 1, 0)]
        ).T
        clauses = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets, weights], _CLAUSE_FIELDS
        )
        return features, pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), clauses
        )


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one document per MinHash and label. Otherwise every word of a duplicated toxic text would look abusive."""

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = (shingle_sets(texts[chunk], 5) for chunk in slice_texts(texts))
        min_hashes = [
            np.append(hashes.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]]
            * (sizes > 0)
            for hashes, sizes in shingles
        ]
        return pa.array(np.concatenate(min_hashes))

    return earliest(
        sample.withColumn("family", compute_minhash("text")),
        ["family", "label"],
        ["doc_id"],
    ).drop("family")


def _term_occurrences(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each term length with its distinct (row, term) pairs, their shortest stems and capped distinct-word counts."""
    words = UnicodeWords(batch["text"])
    salts = mix64(words.owners.view(np.uint64)).view(np.int64)
    stems = words.hash_between(
        words.starts, np.minimum(words.starts + _TERM_LENGTHS[1], words.ends)
    ).view(np.int64)
    distinct_words = factorize_with_counts(words.hashes.view(np.int64) ^ salts)[2]
    for length in _TERM_LENGTHS:
        word_idx, terms = _extract_terms(words, distinct_words, length)
        _, counts, unique_idx = factorize_with_counts(terms ^ salts[word_idx])
        example_idx = word_idx[unique_idx]
        yield length, words.owners[example_idx], terms[unique_idx], stems[
            example_idx
        ], np.minimum(counts, _MAX_WORDS_PER_TEXT)


def _term_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 20):
        labels = batch["label"].to_numpy()
        for length, rows, terms, stems, counts in _term_occurrences(batch):
            group_ids, _, unique_idx = factorize_with_counts(terms)
            key_columns = {
                "length": np.full(len(unique_idx), length),
                "term": terms[unique_idx],
                "stem": stems[unique_idx],
            }
            metrics = {
                "texts": labels[rows],
                "toxic": counts * labels[rows],
                "clean": counts * (1 - labels[rows]),
            }
            yield pa.record_batch(
                key_columns
                | {
                    name: np.bincount(group_ids, values).astype(int)
                    for name, values in metrics.items()
                }
            )


def _find_candidate_terms(sample: DataFrame) -> tuple[pd.DataFrame, float]:
    """Return the terms associated with toxic texts, and a minimum support that no term is likely to reach by chance."""
    counts = sample.mapInArrow(
        _term_evidence,
        "length long, term long, stem long, texts long, toxic long, clean long",
    )
    term_stats = stored(
        counts.groupBy(counts.columns[:3]).agg(
            *(F.sum(name).alias(name) for name in counts.columns[3:])
        )
    )
    n_terms, n_toxic, n_clean = term_stats.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    min_support = (
        math.log(n_terms) / math.log(1 + n_clean / n_toxic)
        if n_toxic and n_clean
        else math.inf
    )
    is_precise = F.col("toxic") >= _MIN_PRECISION * (F.col("toxic") + F.col("clean"))
    candidates = term_stats.where(
        is_precise & (F.col("texts") > 1) & (F.col("toxic") >= min_support)
    )
    scored = (
        candidates.withColumn("loss", F.col("clean") - F.col("toxic"))
        .toArrow()
        .to_pandas()
    )
    return (
        scored.sort_values(["loss", "length", "term"], ignore_index=True),
        min_support,
    )


def _candidate_occurrences(
    keys: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's candidate term indices and counts, and its total clause weight from the lexicon alone."""
    scorer = _ClauseScorer({})
    for batch in split_batches(batches):
        occurrences = [
            [rows, keys.get_indexer(terms ^ length), n_words]
            for length, rows, terms, _, n_words in _term_occurrences(batch)
        ]
        rows, term_idx, counts = np.hstack(occurrences)
        order = np.flatnonzero(term_idx >= 0)[np.argsort(rows[term_idx >= 0])]
        offsets, clauses = (
            np.searchsorted(rows[order], np.arange(len(batch) + 1)),
            scorer.read(batch["text"])[1],
        )
        lexicon_weights = np.bincount(
            clauses.value_parent_indices(),
            clauses.flatten().field("weight"),
            len(batch),
        )
        list_columns = [
            pa.ListArray.from_arrays(offsets, values[order].astype(np.int32))
            for values in (term_idx, counts)
        ]
        yield pa.record_batch(
            [*list_columns, lexicon_weights.astype(float)],
            ["used", "amounts", "listed"],
        )


def _learn_insults(sample: DataFrame) -> dict[int, np.ndarray]:
    """Greedily select the terms that cover the most unexplained weight in the toxic texts."""
    candidates, min_support = _find_candidate_terms(sample)
    if candidates.empty:
        return {}
    keys = pd.Index(candidates["term"] ^ candidates["length"])
    sparse_schema = "used array<int>, amounts array<int>"
    toxic = (
        sample.where("label = 1")
        .mapInArrow(
            partial(_candidate_occurrences, keys), f"{sparse_schema}, listed double"
        )
        .toArrow()
    )
    rows = pc.list_parent_indices(toxic["used"]).to_numpy()
    term_idx, counts = (
        pc.list_flatten(toxic[name]).to_numpy().copy() for name in ("used", "amounts")
    )
    initial_counts = counts.copy()
    costs = candidates["clean"].to_numpy(float)
    stems = candidates["stem"].to_numpy()
    residuals = np.maximum(_SUFFICIENT_WORD_COUNT - toxic["listed"].to_numpy(), 0)
    selected = []
    while (
        gains := np.bincount(term_idx, np.minimum(counts, residuals[rows]), len(keys))
        - costs
    ).max() >= min_support:
        selected.append(best := gains.argmax())
        covered = np.bincount(
            rows, initial_counts * (term_idx == best), len(toxic)
        ).astype(np.int32)
        residuals, costs[best] = np.maximum(residuals - covered, 0), math.inf
        # Avoid counting the same words again for longer or shorter forms of the selected term.
        counts -= np.minimum(counts, covered[rows]) * (stems[term_idx] == stems[best])
    return {
        length: group["term"].to_numpy()
        for length, group in candidates.iloc[selected].groupby("length")
    }


def _extract_curve_features(
    reader: _ClauseScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            [*reader.read(batch["text"])[0].T, batch["label"]],
            ["density", "excess", "label"],
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn insults and coefficients from at most ``max_labelled`` documents with a label (``doc_id``, ``toxic``)."""
    sample = stored(
        _deduplicate_by_minhash(
            sample_labelled_rows(
                select_id_and_text(docs),
                select_valid_labels(labels, "toxic"),
                max_labelled,
            )
        )
    )
    insults = _learn_insults(sample)
    train_data = sample.mapInArrow(
        partial(_extract_curve_features, _ClauseScorer(insults)),
        "density double, excess double, label int",
    )
    train_data = (
        train_data.toArrow().to_pandas().sort_values(train_data.columns).to_numpy()
    )
    return ToxicityModel(
        insults,
        logistic.fit(
            train_data[:, :2], train_data[:, 2], _CURVE_PENALTY, _DEFAULT_CURVE_WEIGHTS
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the matched ``clauses``, each with ``start``, ``end`` and ``weight``."""
    scorer = _ClauseScorer(model.insults)

    @F.arrow_udf(
        "struct<toxicity double, clauses array<struct<start long, end long, weight double>>>"
    )
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        features, clauses = zip(
            *(scorer.read(texts[chunk]) for chunk in slice_texts(texts))
        )
        probabilities = logistic.sigmoid(
            logistic.logits(model.curve, np.vstack(features))
        )
        return pa.StructArray.from_arrays(
            [probabilities, pa.concat_arrays(clauses)], ["toxicity", "clauses"]
        )

    prediction = predict_toxicity(sanitized_text())
    return docs.withColumns(
        {"toxicity": prediction.toxicity, "clauses": prediction.clauses}
    )
