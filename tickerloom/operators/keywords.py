"""BM25 keyword retrieval and reciprocal rank fusion with vector retrieval."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import tokens
from tickerloom.operators.retrieval import DEFAULT_TOP_K
from tickerloom.operators.rows import top
from tickerloom.operators.similarity import SearchSpec, hit_sort_order, find_hits
from tickerloom.operators.skew import prefilter_by_keys, salted_join
from tickerloom.session import checkpoint

# BM25 term frequency saturation and length normalization (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75
# Reciprocal rank fusion: hits taken from each ranking, and the constant added to each rank (Cormack et al., 2009).
FUSION_DEPTH, FUSION_OFFSET = 50, 60

_TERM_BLOCK_SIZE = 1024


def _hash_tokens(text_column: str) -> Column:
    """Tokenize a text column into 64-bit hashes, so that every term has a small, fixed size."""
    return F.transform(tokens(F.col(text_column)), lambda token: F.xxhash64(token))


def _term_matrix(
    term_lists: pa.ChunkedArray,
    terms: pa.ChunkedArray,
    weights: np.ndarray,
    vocabulary: pa.Array,
) -> np.ndarray:
    """Build a matrix of summed weights, with one row per term list and one column per ``vocabulary`` term."""
    column_index = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    flat_index = (
        pc.list_parent_indices(term_lists).to_numpy() * len(vocabulary) + column_index
    )
    return np.bincount(
        flat_index[column_index >= 0],
        weights[column_index >= 0],
        len(term_lists) * len(vocabulary),
    ).reshape(len(term_lists), -1)


def _bm25(
    questions: pa.ChunkedArray, records: pa.ChunkedArray, mean_length: float
) -> np.ndarray:
    (query_terms, idf), record_terms = pc.list_flatten(
        questions
    ).flatten(), pc.list_flatten(records)
    shared_terms = pc.unique(record_terms.filter(pc.is_in(record_terms, query_terms)))
    length_norm = K1 * (
        1 - B + B * pc.list_value_length(records).to_numpy()[:, None] / mean_length
    )
    scores = np.zeros((len(questions), len(records)))
    for start in range(0, len(shared_terms), _TERM_BLOCK_SIZE):
        block_terms = shared_terms[start : start + _TERM_BLOCK_SIZE]
        tf = _term_matrix(
            records, record_terms, np.ones(len(record_terms)), block_terms
        )
        saturated_tf = (K1 + 1) * tf / (tf + length_norm)
        scores += (
            _term_matrix(questions, query_terms, idf.to_numpy(), block_terms)
            @ saturated_tf.T
        )
    return np.where(scores > 0, scores, np.nan)


def search_keywords(
    questions: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` records for each ``question``, ranked by the BM25 score of their ``content``.

    Spark computes the IDF of the query terms, and scoring runs as a block search. Joining on terms would produce
    nearly a cross join of queries and records, because almost every pair shares a common term.
    """
    corpus = checkpoint(
        records.select("id", _hash_tokens("content").alias("terms"))
    ).filter(F.size("terms") > 0)
    n_docs, mean_length = corpus.agg(F.count("*"), F.avg(F.size("terms"))).first()

    query_terms = questions.select("query_id", _hash_tokens("question").alias("terms"))
    exploded_term = F.explode(F.array_distinct("terms")).alias("term")
    query_terms = query_terms.select("query_id", exploded_term)
    record_terms = corpus.select(exploded_term)
    doc_freq = F.count("*")
    idf = F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    idf_by_term = (
        prefilter_by_keys(record_terms, query_terms, ["term"]).groupBy("term").agg(idf)
    )
    weights = F.sort_array(F.collect_list(F.struct("term", "rarity"))).alias("terms")
    weighted_queries = checkpoint(
        salted_join(query_terms, idf_by_term, ["term"]).groupBy("query_id").agg(weights)
    )
    return find_hits(
        weighted_queries,
        corpus,
        SearchSpec(k, on="terms", score=partial(_bm25, mean_length=mean_length)),
    )


def fuse_rankings(
    vector_hits: DataFrame, keyword_hits: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` records per query by reciprocal rank fusion of the vector and keyword hits."""
    vector_ranks = vector_hits.select(
        "query_id", "id", F.col("hit_rank").alias("vector_rank")
    )
    keyword_ranks = keyword_hits.select(
        "query_id", "id", F.col("hit_rank").alias("keyword_rank")
    )
    ranks = vector_ranks.unionByName(keyword_ranks, allowMissingColumns=True)
    fused = ranks.groupBy("query_id", "id").agg(
        F.round(
            F.sum(1 / (FUSION_OFFSET + F.coalesce("vector_rank", "keyword_rank"))), 9
        ).alias("score"),
        F.min("vector_rank").alias("vector_rank"),
        F.min("keyword_rank").alias("keyword_rank"),
    )
    return top(fused, ["query_id"], hit_sort_order(), k, "hit_rank")
