"""Rerank search hits with a pluggable model that scores each question-hit pair."""

from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.json import get_json_field, parse_json
from tickerloom.models.lexical import terms
from tickerloom.operators.rows import top

RERANK_DEPTH = 50

# Takes a list of (question, title, content) tuples and returns a relevance score for each; higher is better.
Reranker = Callable[[list[tuple[str, str, str]]], list[float]]


def _unigrams_and_bigrams(text: str) -> set[str]:
    tokens = terms(text)
    return {*tokens, *map(" ".join, pairwise(tokens))}


def phrase_overlap(candidates: list[tuple[str, str, str]]) -> list[float]:
    """Score by length-weighted coverage of the question's unigrams and bigrams, averaged over title and content.

    This is the default offline reranker.
    """
    ngrams = {
        text: _unigrams_and_bigrams(text)
        for text in {text for texts in candidates for text in texts}
    }

    def score_overlap(question: str, text: str) -> float:
        return sum(map(len, ngrams[question] & ngrams[text])) / max(
            sum(map(len, ngrams[question])), 1
        )

    return [
        (score_overlap(question, title) + score_overlap(question, content)) / 2
        for question, title, content in candidates
    ]


def rerank(hits: DataFrame, k: int, reranker: Reranker = phrase_overlap) -> DataFrame:
    """Return the top ``k`` hits per query by relevance score, breaking ties by original rank."""

    def score_batch(
        questions: pa.Array, titles: pa.Array, contents: pa.Array
    ) -> pa.Array:
        columns = [
            column.fill_null("").to_pylist() for column in (questions, titles, contents)
        ]
        return pa.array(reranker(list(zip(*columns))), pa.float64())

    title = let(
        parse_json(F.col("meta")),
        lambda meta: F.coalesce(
            get_json_field(meta, "headline"), get_json_field(meta, "title")
        ),
    )
    candidates_df = hits.withColumnRenamed("hit_rank", "vector_rank").withColumn(
        "title", title
    )
    partitioned_df = candidates_df.repartition(
        hits.sparkSession.sparkContext.defaultParallelism, "query_id"
    )
    scored_df = partitioned_df.withColumn(
        "relevance", F.arrow_udf(score_batch, "double")("question", "title", "content")
    )
    return top(
        scored_df, ["query_id"], [F.desc("relevance"), "vector_rank"], k, "hit_rank"
    )
