"""Tests that the co-trained quality classifier generalizes to documents with held-out labels."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    assign_fold,
    generate_text,
)
from tickerloom.llm import logistic, quality, queries
from tickerloom.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tickerloom.llm.words import mix64

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(spark, corpus):
    actual = collect_by_id(queries.quality_scores(spark, corpus.folder))
    held_out_labels = [
        row for row in corpus.rows("labels") if assign_fold(row["doc_id"], 5) == 0
    ]
    held_out = [(actual[row["doc_id"]], row["quality"]) for row in held_out_labels]
    assert len(actual) == len(corpus.rows("documents")) and all(
        row["held_out"] for row, _ in held_out
    )
    assert np.mean([row["keep"] for row, label in held_out if label]) >= 0.98
    assert np.mean([row["keep"] for row, label in held_out if not label]) <= 0.1
    assert (
        np.mean([(row["quality_score"] - label) ** 2 for row, label in held_out])
        <= 0.02
    )


def test_pseudo_labels_compensate_for_small_labelled_set(spark, corpus):
    docs, labels = (
        queries.table(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels, CoTrainingConfig(most_labelled=100))
    assert all(100 < count <= 300 for count in model.pseudo_labels.values())
    predictions_df = score_quality(docs, model).join(labels, "doc_id")
    assert (
        predictions_df.agg(
            F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.95
    )


def _run_reference_co_training(
    views: list[np.ndarray], labels: dict[int, int], config: CoTrainingConfig
) -> np.ndarray:
    """Run co-training in memory and return each document's score. Row ``n`` of each view is document ``n``."""
    labelled_ids = sorted(
        labels, key=lambda doc_id: mix64(np.array([doc_id], np.uint64))[0]
    )
    calibration_ids = labelled_ids[: len(labelled_ids) // 4]
    y_true = np.array([labels[doc_id] for doc_id in labelled_ids])
    labels_by_view = [
        {doc_id: labels[doc_id] for doc_id in labelled_ids[len(calibration_ids) :]}
        for _ in views
    ]
    unlabelled_ids = set(range(len(views[0]))) - labels.keys()

    def fit_predict_logits(
        view: np.ndarray, train_labels: dict[int, int]
    ) -> np.ndarray:
        train_features = view[list(train_labels)]
        scaled = (view - train_features.mean(axis=0)) / np.maximum(
            train_features.std(axis=0), 0.1
        )
        return logistic.logits(
            logistic.fit(
                scaled[list(train_labels)], np.array(list(train_labels.values())), 3.0
            ),
            scaled,
        )

    for _ in range(config.rounds):
        for logits, other_view_labels in zip(
            list(map(fit_predict_logits, views, labels_by_view)), labels_by_view[::-1]
        ):
            for label, margins in enumerate([-logits, logits]):
                top_ids = sorted(
                    unlabelled_ids, key=lambda doc_id: (-margins[doc_id], doc_id)
                )[: (y_true == label).sum()]
                other_view_labels |= {
                    doc_id: label
                    for doc_id in top_ids
                    if logistic.sigmoid(margins[doc_id]) >= config.confidence
                }
        unlabelled_ids -= labels_by_view[0].keys() | labels_by_view[1].keys()

    def calibrate(view_logits: np.ndarray, prior: list[float]) -> np.ndarray:
        return logistic.logits(
            logistic.fit(
                view_logits[calibration_ids], y_true[: len(calibration_ids)], 1.0, prior
            ),
            view_logits,
        )

    calibrated = [
        calibrate(logits[:, None], [0, 1])
        for logits in map(fit_predict_logits, views, labels_by_view)
    ]
    return logistic.sigmoid(calibrate(np.column_stack(calibrated), [0, 0.5, 0.5]))


def test_co_training_learns_unlabelled_low_quality_pattern_and_matches_reference(spark):
    # The low-quality text is synthetic. Only the all-caps kind is labelled, but its source also has numeric pages.
    def generate_page(seed: int, kind: str) -> str:
        numeric_text = " ".join(str(seed * 7919 * n % 99_991) for n in range(1, 94))
        return {
            "good": generate_text(seed, 80),
            "shouting": generate_text(seed, 80).upper(),
            "figures": numeric_text,
        }[kind]

    kinds = [("good", "wire"), ("shouting", "farm")] * 20 + [
        ("good", "wire"),
        ("figures", "farm"),
    ] * 50
    rows = [
        (doc_id, generate_page(min(doc_id, 100 + doc_id % 2), kind), source)
        for doc_id, (kind, source) in enumerate(kinds)
    ]
    labels_by_id = {
        doc_id: int(kind == "good") for doc_id, (kind, _) in enumerate(kinds[:40])
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    label_rows = [*labels_by_id.items()]
    configs = CoTrainingConfig(rounds=0), CoTrainingConfig(confidence=0.7)
    baseline, co_trained = (
        fit_quality(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), config)
        for config in configs
    )

    def collect_features(df) -> list[np.ndarray]:
        return list(
            map(
                np.array,
                zip(
                    *(
                        views
                        for (views,) in df.select(
                            quality._features_column(df)
                        ).collect()
                    )
                ),
            )
        )

    unseen = collect_features(
        spark.createDataFrame(
            [
                (doc_id, generate_page(doc_id, "figures"), "wire")
                for doc_id in range(1, 30)
            ],
            docs.schema,
        )
    )
    before, after = (
        logistic.sigmoid(model.classifiers["content"].logits(unseen[0])).mean()
        for model in (baseline, co_trained)
    )
    assert after < 0.1 and after < before / 3
    scores = [row.quality_score for row in score_quality(docs, co_trained).collect()]
    assert np.allclose(
        scores,
        _run_reference_co_training(collect_features(docs), labels_by_id, configs[1]),
        atol=1e-4,
    )


def test_scores_edge_case_rows(spark):
    # The all-caps text is synthetic test data.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 80)
                if doc_id % 3
                else generate_text(doc_id, 80).upper().replace(" ", "!!! ")
            ),
        )
        for doc_id in range(60)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(40)] + [
        (None, 1),
        (41, None),
        (42, 0),
        (42, 1),
        (1, 1),
        (99, 0),
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, generate_text(1, 100_000)),
        (None, generate_text(2, 80)),
        rows[1],
    ]
    docs = create_documents_df(
        spark, rows + edge_cases, ["keep", "views", "label"]
    ).withColumn("source", F.lit(None).cast("string"))
    model = fit_quality(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    scored = score_quality(docs, model).collect()
    assert [row.keep for row in scored[:60]] == [doc_id % 3 > 0 for doc_id in range(60)]
    assert all(0 <= row.quality_score <= 1 for row in scored) and scored[-2].keep
    assert np.allclose(
        [row.quality_score for row in (scored[60], scored[1])],
        [scored[61][-1], scored[-1][-1]],
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.keep for row in scored
    )


def test_keeps_all_documents_without_labels(spark):
    docs = create_documents_df(spark, [(1, "text"), (2, None)])
    model = fit_quality(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert [
        (row.quality_score, row.keep) for row in score_quality(docs, model).collect()
    ] == [(0.5, True)] * 2
    assert (
        drop_low_quality(
            docs, fit_quality(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        ).count()
        == 2
    )
    assert score_quality(
        docs.limit(0),
        fit_quality(docs.limit(0), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
    ).isEmpty()


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    weights = np.array([-1.0, 2.0, 0.5])
    labels = (
        rng.random(20_000) < logistic.sigmoid(logistic.logits(weights, features))
    ).astype(int)
    assert np.allclose(logistic.fit(features, labels, penalty=0.1), weights, atol=0.1)
