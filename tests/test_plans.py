"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tickerloom.jobs import answers
from tickerloom.operators.retrieval import filter_valid_queries
from tickerloom.plans import documents, feeds, retrieval, revisions
from tickerloom.sources.tables import load, get_table_locations


@pytest.fixture
def plan_of(spark, handmade, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(query) -> str:
        query(spark, handmade.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        feeds.decode_events,
        documents.news_to_documents,
        documents.split_passages,
        documents.split_words,
    ],
)
def test_text_is_processed_in_the_jvm_without_hash_partitioning(plan_of, query):
    assert not re.search("EvalPython|MapInArrow|hashpartitioning", plan_of(query))


def test_event_filtering_parses_json_once(plan_of):
    assert plan_of(feeds.event_metadata).count("parseJson") == 1


def test_tumbling_windows_shuffle_once_and_prune_content_column(plan_of):
    plan = plan_of(revisions.collect_tumbling)
    assert plan.count("Exchange") == 1
    assert "content" not in plan


def test_approximate_search_prunes_cell_partitions_and_avoids_joins(plan_of):
    plan = plan_of(retrieval.knn_approx)
    assert re.search(r"PartitionFilters: \[[^]]*cell", plan)
    assert "WindowGroupLimit" in plan
    assert not re.search("Join|Cartesian", plan)


def test_exact_search_prunes_text_columns_for_scoring(plan_of, monkeypatch):
    def score_records(spark, folder):
        valid_queries_df = filter_valid_queries(load(spark, folder, "questions"))
        return answers.find_nearest_records(
            spark, *get_table_locations(folder, "index_records"), valid_queries_df
        )

    monkeypatch.setattr(answers, "with_texts", lambda hits, _: hits)
    plan = plan_of(score_records)
    assert "MapInArrow" in plan and not re.search("content|meta", plan)
