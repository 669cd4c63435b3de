"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses content features: character classes, words and repetition. The other uses only page metadata:
source, language, size, compressed size and line layout. In each round, both score all unlabelled documents, and each
passes its most confident predictions to the other as pseudo-labels. Both are then calibrated on a labelled holdout set,
which is also used to fit the weights that combine their log odds.

Null texts are treated as empty, and a null or missing source or language is treated as a regular category. Duplicate
rows get the same score and are deduplicated for training. Ties in confidence go to the lower ``doc_id``. Texts are
never truncated. A model trained without labelled documents scores every row 0.5 and therefore accepts it. Empty input
produces empty output. Output columns overwrite input columns of the same name.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import logistic
from tickerloom.llm.steps import (
    select_valid_labels,
    sample_labelled_rows,
    deduplicate_by_id,
    stored,
    sanitized_text,
)
from tickerloom.llm.words import (
    KINDS,
    NEWLINE,
    SPACE,
    STOP,
    UnicodeWords,
    matrix_to_list_array,
    mix64,
    slice_texts,
    window_hashes,
)

THRESHOLD = 0.5

_VIEWS = ("content", "page")
_PAGE_FIELDS = ("source", "lang")
_WORD_BUCKETS = 64
_FIELD_BUCKETS = 32
_WORD_LENGTHS = 12
_PENALTY = 3.0
_CALIBRATION_PENALTY = 1.0
# Fraction of the labelled documents held out for calibration.
_CALIBRATION_SHARE = 0.25


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters."""

    most_labelled: int = 20_000
    """Maximum number of labelled documents to sample."""
    rounds: int = 3
    exchanged: int = 2_000
    """Maximum number of pseudo-labels per classifier per round, split by the class distribution of the true labels."""
    confidence: float = 0.95


class Classifier(NamedTuple):
    """A logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, datasets: list[tuple[np.ndarray, np.ndarray]]) -> "Classifier":
        """Fit on (features, labels) pairs. A minimum scale prevents near-constant features from dominating."""
        features, labels = map(np.concatenate, zip(*datasets))
        features -= (centre := features.mean(axis=0))
        features /= (
            scale := np.maximum(
                np.sqrt(np.einsum("ij,ij->j", features, features) / len(labels)), 0.1
            )
        )
        return cls(centre, scale, logistic.fit(features, labels, _PENALTY))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds that each document is high quality."""
        return logistic.logits(self.weights, (features - self.centre) / self.scale)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Classifier":
        """Return a copy with the same ranking, calibrated on the given documents using Platt scaling."""
        intercept, slope = logistic.fit(
            self.logits(features)[:, None], labels, _CALIBRATION_PENALTY, [0, 1]
        )
        return self._replace(
            weights=np.append(
                intercept + slope * self.weights[0], slope * self.weights[1:]
            )
        )


class QualityModel(NamedTuple):
    """The calibrated classifier and pseudo-label count for each view, plus the ensemble weights."""

    classifiers: dict[str, Classifier]
    weights: np.ndarray
    pseudo_labels: dict[str, int]


def _histograms(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + values, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repeated_ngram_ratio(words: UnicodeWords, ngram_size: int) -> np.ndarray:
    """Return the number of repeated word n-grams in each text, divided by its word count."""
    hashes = window_hashes(words.hashes, ngram_size)
    text_indices = words.owners[: len(hashes)]
    keys = np.sort(
        (text_indices << 40 | (hashes >> 24).view(np.int64))[
            text_indices == words.owners[ngram_size - 1 :]
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.counts)
    ) / np.maximum(words.counts, 1)


def _extract_view_features(
    texts: pa.Array, field_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = UnicodeWords(texts)
    n_texts = len(texts)
    n_classes = len(KINDS)
    sizes = np.diff(words.origins)
    class_bigrams = np.roll(words.kinds, 1) * n_classes + words.kinds
    class_bigrams = _histograms(
        np.repeat(np.arange(n_texts), sizes), class_bigrams, n_texts, n_classes**2
    )
    length_counts = _histograms(
        words.owners,
        np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
        n_texts,
        _WORD_LENGTHS,
    )
    bucket_counts = _histograms(
        words.owners,
        words.hashes.view(np.int64) % _WORD_BUCKETS,
        n_texts,
        _WORD_BUCKETS,
    )
    content = [
        *map(_sqrt_frequencies, (class_bigrams, length_counts, bucket_counts)),
        *(_repeated_ngram_ratio(words, n) for n in (1, 2, 5)),
    ]

    class_bigrams = class_bigrams.reshape(n_texts, n_classes, n_classes)
    n_lines = class_bigrams[:, :, NEWLINE].sum(axis=1)
    n_spaces = class_bigrams[:, :, SPACE].sum(axis=1)
    compressor = zstandard.ZstdCompressor(level=1)
    compression_ratios = [
        len(compressor.compress(text)) / (len(text) + 9)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    layout = np.log(
        [
            sizes,
            n_lines,
            sizes / n_lines,
            sizes / (n_spaces + n_lines),
            compression_ratios,
        ]
    ).T
    field_counts = _histograms(
        np.repeat(np.arange(n_texts), field_buckets.shape[1]),
        field_buckets.ravel(),
        n_texts,
        _FIELD_BUCKETS,
    )
    return np.column_stack(content), np.column_stack(
        [layout, class_bigrams[:, STOP, NEWLINE] / n_lines, field_counts]
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _features_column(docs: DataFrame) -> Column:
    @F.arrow_udf("struct<content array<float>, page array<float>>")
    def extract_features(texts: pa.Array, field_buckets: pa.Array) -> pa.Array:
        views = zip(
            *(
                _extract_view_features(texts[chunk], _to_matrix(field_buckets[chunk]))
                for chunk in slice_texts(texts)
            )
        )
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(np.vstack(view, dtype=np.float32)) for view in views],
            _VIEWS,
        )

    values = [
        F.col(name).cast("string") if name in docs.columns else F.lit(None)
        for name in _PAGE_FIELDS
    ]
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), value), _FIELD_BUCKETS)
        for name, value in zip(_PAGE_FIELDS, values)
    ]
    return extract_features(sanitized_text(), F.array(*buckets))


def _select_confident(
    classifiers: dict[str, Classifier],
    quotas: list[int],
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each classifier's most confident predictions per batch and class as candidate labels for the other."""
    for batch in filter(len, batches):
        for teacher, student in _VIEWS, _VIEWS[::-1]:
            logits = classifiers[teacher].logits(_to_matrix(batch[teacher]))
            for label, margins in enumerate((-logits, logits)):
                top_k = np.lexsort((batch["doc_id"].to_numpy(), -margins))[
                    : quotas[label]
                ]
                top_k = top_k[logistic.sigmoid(margins[top_k]) >= confidence]
                predictions = {
                    "pupil": pa.repeat(student, len(top_k)),
                    "label": np.full(len(top_k), label),
                }
                yield pa.record_batch(
                    predictions
                    | {"margin": margins[top_k], "doc_id": batch["doc_id"].take(top_k)}
                )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, Classifier],
    quotas: list[int],
    confidence: float,
):
    """Return one round's pseudo-labelled documents, capped at the per-class quotas for each receiving classifier."""
    select_candidates = partial(_select_confident, classifiers, quotas, confidence)
    candidates = stored(
        unlabelled.mapInArrow(
            select_candidates, "pupil string, label long, margin double, doc_id long"
        )
    )
    top_candidates = [
        candidates.filter(f"pupil = '{student}' AND label = {label}")
        .orderBy(F.desc("margin"), "doc_id")
        .limit(quota)
        for student in _VIEWS
        for label, quota in enumerate(quotas)
    ]
    return unlabelled.join(
        F.broadcast(reduce(DataFrame.union, top_candidates)), "doc_id"
    )


def _collect_columns(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect a bounded DataFrame as column arrays in deterministic hash order. Return ``{}`` if it has no rows."""
    batches = [batch for batch in df.toArrow().to_batches() if len(batch)]
    if not batches:
        return {}
    order = np.argsort(
        mix64(np.concatenate([batch["doc_id"] for batch in batches]).view(np.uint64)),
        kind="stable",
    )
    converters = {
        name: _to_matrix if name in _VIEWS else np.array for name in df.columns
    }
    return {
        name: np.concatenate([convert(batch[name]) for batch in batches])[order]
        for name, convert in converters.items()
    }


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a quality model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and all unlabelled documents."""
    labels = select_valid_labels(labels, "quality")
    features_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _features_column(docs).alias("views"),
    )
    features_df = stored(
        features_df.select("doc_id", "views.*").filter(F.col("doc_id").isNotNull())
    )
    if not (
        sample := _collect_columns(
            sample_labelled_rows(features_df, labels, config.most_labelled)
        )
    ):
        return QualityModel({}, np.zeros(1), {})

    targets = sample["label"]
    n_holdout = int(_CALIBRATION_SHARE * len(sample["label"]))
    training_data = {
        view: [(sample[view][n_holdout:], targets[n_holdout:])] for view in _VIEWS
    }

    def fit_classifiers() -> dict[str, Classifier]:
        return {
            view: Classifier.fit(datasets) for view, datasets in training_data.items()
        }

    # Cap each round at the number of true labels so that pseudo-labels do not dominate training.
    quotas = [
        round(min(config.exchanged, len(targets)) * np.mean(targets == label))
        for label in (0, 1)
    ]
    unlabelled = stored(
        deduplicate_by_id(features_df.join(labels, "doc_id", "left_anti"))
    )
    for _ in range(config.rounds):
        if not (
            pseudo_labelled := _collect_columns(
                _exchange_pseudo_labels(
                    unlabelled, fit_classifiers(), quotas, config.confidence
                )
            )
        ):
            break
        for view in _VIEWS:
            training_data[view].append(
                (
                    pseudo_labelled[view][pseudo_labelled["pupil"] == view],
                    pseudo_labelled["label"][pseudo_labelled["pupil"] == view],
                )
            )
        used_ids = docs.sparkSession.createDataFrame(
            pa.table({"doc_id": pseudo_labelled["doc_id"]})
        )
        unlabelled = unlabelled.join(F.broadcast(used_ids), "doc_id", "left_anti")

    classifiers = {
        view: clf.calibrated(sample[view][:n_holdout], targets[:n_holdout])
        for view, clf in fit_classifiers().items()
    }
    view_logits = np.column_stack(
        [clf.logits(sample[view][:n_holdout]) for view, clf in classifiers.items()]
    )
    weights = logistic.fit(
        view_logits, targets[:n_holdout], _CALIBRATION_PENALTY, [0, 0.5, 0.5]
    )
    return QualityModel(
        classifiers,
        weights,
        {
            view: sum(len(y) for _, y in datasets[1:])
            for view, datasets in training_data.items()
        },
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(views: pa.Array) -> pa.Array:
        view_logits = [
            clf.logits(_to_matrix(views.field(view)))
            for view, clf in model.classifiers.items()
        ]
        view_logits = np.reshape(view_logits, (len(view_logits), len(views))).T
        return pa.array(logistic.sigmoid(logistic.logits(model.weights, view_logits)))

    return score(_features_column(docs))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` (the probability of high quality) and ``keep`` (whether the score meets the threshold)."""
    return docs.withColumn("quality_score", _score_column(docs, model)).withColumn(
        "keep", F.col("quality_score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose quality score meets the threshold, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= threshold)
