"""Tests that approximate and model-based queries stay within their error bounds."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import START_TIME
from tests.support import Tables, validate_hits, grouped, collect_rows
from tickerloom.jobs.symbols import suggest_symbols
from tickerloom.plans import retrieval, revisions, symbols
from tickerloom.sources.store import read_output


def test_lag_quantiles_are_within_rank_error_bounds(spark, tables):
    versions = brute_force.get_valid_versions(tables.rows("news_versions"))
    by_day = grouped(
        [row | {"day": row["received_at"].date()} for row in versions], "day"
    )
    rows = collect_rows(revisions.arrival_lag_quantiles(spark, tables.folder))
    assert sorted(row["arrival_date"] for row in rows) == sorted(by_day)
    for row in rows:
        lags = sorted(
            (version["received_at"] - version["updated_at"]).total_seconds()
            for version in by_day[row["arrival_date"]]
        )
        n = len(lags)
        assert (row["n_versions"], row["n_over_wait"], row["max_lag"]) == (
            n,
            sum(lag > 1 for lag in lags),
            lags[-1],
        )
        for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert lags[min_rank - 1] <= row[name] <= lags[max_rank - 1]


def test_symbol_reach_approximates_distinct_article_counts(spark, tables):
    ids_by_symbol = {}
    for row in tables.rows("news_versions"):
        for symbol in (
            set(filter(None, row["symbols"] or [])) if row["id"] is not None else ()
        ):
            ids_by_symbol.setdefault(symbol, {}).setdefault(
                row["received_at"].date(), []
            ).append(row["id"])
    rows = collect_rows(symbols.symbol_reach(spark, tables.folder))
    assert (
        len(grouped(rows, "symbol", "arrival_date"))
        == len(rows)
        == sum(map(len, ids_by_symbol.values()))
    )
    for row in rows:
        ids_by_day, arrival_date = ids_by_symbol[row["symbol"]], row["arrival_date"]
        cumulative_ids = {
            article_id
            for day in ids_by_day
            if day <= arrival_date
            for article_id in ids_by_day[day]
        }
        assert row["n_versions"] == len(ids_by_day[arrival_date])
        assert row["day_articles"] == pytest.approx(
            len(set(ids_by_day[arrival_date])), rel=0.05
        )
        assert row["total_articles"] == pytest.approx(len(cumulative_ids), rel=0.05)


def _validate_centroids(tables, rows: list[dict], cluster_col: str) -> np.ndarray:
    """Check the scores and convergence of a clustering of the searchable records, and return its centroids."""
    unit_vectors = brute_force.get_record_unit_vectors(tables)
    index = brute_force.index(tables)
    assert sorted((row["id"], row["seq"]) for row in rows) == sorted(
        (key, index[key]["seq"]) for key in unit_vectors
    )
    clusters = grouped(rows, cluster_col)
    sums = [
        sum(unit_vectors[row["id"]] for row in clusters[cluster_id])
        for cluster_id in range(len(clusters))
    ]
    centroids = np.array([brute_force.direction(total) for total in sums])
    n_converged = 0
    for row in rows:
        similarities = centroids @ unit_vectors[row["id"]]
        assert row["score"] == pytest.approx(similarities[row[cluster_col]], abs=1e-4)
        n_converged += similarities.max() - similarities[row[cluster_col]] <= 0.001
    assert n_converged >= 0.9 * len(rows)
    return centroids


def test_index_cells_converge_and_recall_report_matches_reference(spark, tables):
    rows = collect_rows(retrieval.train_index_cells(spark, tables.folder))
    centroids = _validate_centroids(tables, rows, "cell")
    assert len(centroids) == math.ceil(math.sqrt(len(rows)))

    cells = {row["id"]: row["cell"] for row in rows}
    hits = brute_force.get_exact_top_k(tables)
    cell_sizes = Counter(cells.values())
    questions = brute_force.get_question_unit_vectors(tables)
    report = collect_rows(retrieval.knn_recall_report(spark, tables.folder))
    assert [row["n_probes"] for row in report] == [1, 2, 4, 8, 16]
    for row in report:
        probed = {
            key: np.argsort(-centroids @ vector)[: row["n_probes"]]
            for key, vector in questions.items()
        }
        assert row["n_questions"] == len(questions)
        assert row["recall"] == pytest.approx(
            np.mean([cells[hit] in probed[key] for key in hits for hit in hits[key]])
        )
        scanned_fractions = [
            sum(cell_sizes[cell] for cell in probed[key]) / len(rows)
            for key in questions
        ]
        assert row["scanned_share"] == pytest.approx(np.mean(scanned_fractions))


def test_corpus_themes_returns_ten_clusters_with_one_representative_each(spark, tables):
    rows = collect_rows(retrieval.corpus_themes(spark, tables.folder))
    assert len(_validate_centroids(tables, rows, "theme")) == 10
    for members in grouped(rows, "theme").values():
        assert {row["theme_size"] for row in members} == {len(members)}
        representative = min(members, key=lambda row: (-row["score"], row["id"]))
        assert [row for row in members if row["is_typical"]] == [representative]


def test_knn_approx_reaches_90_percent_recall(spark, tables):
    hits = grouped(collect_rows(retrieval.knn_approx(spark, tables.folder)), "query_id")
    questions = brute_force.get_question_unit_vectors(tables)
    assert hits.keys() == questions.keys()
    rankings = brute_force.rank_records(
        questions, brute_force.get_record_unit_vectors(tables)
    )
    assert (
        np.mean(
            [
                correct
                for key, scores in rankings
                for correct in validate_hits(hits[key], "id", scores)
            ]
        )
        >= 0.9
    )


def test_related_records_come_from_other_sources(spark, tables):
    hits = grouped(collect_rows(retrieval.related_records(spark, tables.folder)), "id")
    unit_vectors = brute_force.get_record_unit_vectors(tables)
    urls = {
        key: brute_force.parse_json_object(row["meta"]).get("url")
        for key, row in brute_force.index(tables).items()
    }
    assert hits.keys() == unit_vectors.keys()
    is_correct = []
    for key, scores in brute_force.rank_records(unit_vectors, unit_vectors):
        same_source_ids = (
            {key}
            if urls[key] is None
            else {other for other in scores if urls[other] == urls[key]}
        )
        candidate_scores = {
            other: score
            for other, score in scores.items()
            if other not in same_source_ids
        }
        is_correct += validate_hits(hits[key], "related_id", candidate_scores)
    assert np.mean(is_correct) >= 0.8


def test_suggest_symbols_predicts_known_tickers_for_unlabeled_and_held_out_articles(
    spark, tables
):
    articles = [
        history[-1] for history in brute_force.get_version_histories(tables).values()
    ]
    labels = {
        article["id"]: (article["symbols"] or [None])[0] or None for article in articles
    }
    holdout_date = max(
        article["updated_at"].date() for article in articles if labels[article["id"]]
    )
    train_ids = {
        row["id"]
        for row in articles
        if labels[row["id"]] and row["updated_at"].date() < holdout_date
    }
    label_counts = Counter(labels[key] for key in train_ids)

    rows = collect_rows(symbols.suggest_symbols(spark, tables.folder))
    assert len(rows) == len(labels) - len(train_ids)
    assert {row["id"]: row["label"] for row in rows} == {
        key: labels[key] for key in labels.keys() - train_ids
    }
    assert all(
        row["suggested"] in label_counts and 0 <= row["confidence"] <= 1 for row in rows
    )
    if len(train_ids) >= 1000:
        held_out = [row for row in rows if row["label"]]
        baseline = np.mean(
            [row["label"] == label_counts.most_common(1)[0][0] for row in held_out]
        )
        assert (
            np.mean([row["label"] == row["suggested"] for row in held_out])
            >= baseline + 0.2
        )


def test_suggest_symbols_learns_company_names_without_label_leakage(spark, tmp_path):
    def run_job(name: str, held_out_label_fn) -> tuple[dict, dict]:
        rng, rows = random.Random(1), []
        for n in range(240):
            company = n % 20
            other = rng.randrange(20)
            is_held_out = n >= 200
            timestamp = (START_TIME + timedelta(days=is_held_out)).strftime(
                "%Y-%m-%dT%H:%M:%SZ"
            )
            texts = {
                "headline": f"Firm{company} reports",
                "content": f"<p>Firm{company} beat Firm{other} today</p>",
            }
            label = held_out_label_fn(company) if is_held_out else f"T{company}"
            rows.append(
                {
                    "seq": n,
                    "id": n,
                    "symbols": [label],
                    "created_at": timestamp,
                    "updated_at": timestamp,
                }
                | texts
            )
        news_path = Tables.write(tmp_path / name, {"news_versions": rows}).path(
            "news_versions"
        )
        suggestions = collect_rows(
            suggest_symbols(spark, news_path, f"{tmp_path}/{name}/out")
        )
        report = collect_rows(read_output(spark, f"{tmp_path}/{name}/out/accuracy"))[0]
        return {row["id"]: row["suggested"] for row in suggestions}, report

    predictions, report = run_job("true", lambda company: f"T{company}")
    assert report == {"n_articles": 40, "accuracy": 1.0, "baseline_accuracy": 0.05}
    assert run_job("wrong", lambda company: "T0")[0] == predictions
