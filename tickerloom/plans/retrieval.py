"""Query plans for index search and retrieval-augmented question answering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import answers, compressed_index, live_answers
from tickerloom.jobs.cell_index import CellIndex, build_cell_index, grow_cell_index
from tickerloom.jobs.search_index import read_index
from tickerloom.models.embedding import FoldedEmbedder, embedding
from tickerloom.models.reranking import RERANK_DEPTH, rerank
from tickerloom.operators import cells, keywords, prompts, retrieval
from tickerloom.operators.index import filter_searchable
from tickerloom.plans.feeds import recorded_web
from tickerloom.session import cached, work_folder
from tickerloom.sources.tables import load, get_table_locations

NUM_THEMES = 10
INCREMENTAL_START = "2024-05-29T00:00:00Z"

_HIT_COLUMNS = ["query_id", "hit_rank", "id", "score"]


def _load_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "questions")


def _load_valid_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.filter_valid_queries(_load_queries(spark, data_dir))


def _load_index(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_index(spark, *get_table_locations(data_dir, "index_records"), fields)


def _load_searchable_records(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return filter_searchable(_load_index(spark, data_dir, "vector", *fields))


def _build_cell_index(spark: SparkSession, data_dir: str) -> CellIndex:
    return build_cell_index(
        spark,
        *get_table_locations(data_dir, "index_records"),
        work_folder(spark, "cells")
    )


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the text of each query."""
    embedded = _load_queries(spark, data_dir).withColumn(
        "vector", embedding("question")
    )
    return embedded.select(
        "query_id", "question", F.size("vector").alias("n_dims"), "vector"
    )


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's three nearest records using exact search."""
    hits = answers.find_nearest_records(
        spark,
        *get_table_locations(data_dir, "index_records"),
        _load_valid_queries(spark, data_dir)
    )
    return hits.select(*_HIT_COLUMNS, "content", "meta")


def knn_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's three nearest records among those matching its ticker."""
    return retrieval.nearest_by_symbol(
        _load_valid_queries(spark, data_dir),
        _load_searchable_records(spark, data_dir, "meta"),
    ).select(_HIT_COLUMNS)


def knn_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's three nearest records with distinct source URLs."""
    hits = retrieval.nearest_sources(
        _load_valid_queries(spark, data_dir),
        _load_searchable_records(spark, data_dir, "meta"),
    )
    return hits.select(*_HIT_COLUMNS, "url")


def knn_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's three nearest records uploaded in the 24 hours before query time."""
    uploads = load(spark, data_dir, "index_records")
    return retrieval.nearest_recent_as_of(
        _load_valid_queries(spark, data_dir), uploads
    ).select(*_HIT_COLUMNS, "seq")


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cell index and return each record's cell and cosine similarity to its centroid."""
    return _build_cell_index(spark, data_dir).records.select(
        "id", "seq", "cell", "score"
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's three approximate nearest neighbors by probing its nearest cells."""
    index = _build_cell_index(spark, data_dir)
    records = index.records.select("id", "cell", "vector")
    return retrieval.nearest_in_cells(
        _load_valid_queries(spark, data_dir), records, index.centres
    ).select(_HIT_COLUMNS)


def compressed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's 128-byte quantized code, reconstructed vector and reconstruction quality."""
    input_paths = get_table_locations(data_dir, "index_records", "questions")
    return compressed_index.compress_index(
        spark, *input_paths, work_folder(spark, "compressed")
    )


def knn_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged query's approximate top three hits, shortlisted from codes and rescored on full vectors."""
    index_path, queries_path, output_dir = *get_table_locations(
        data_dir, "index_records", "question_log"
    ), work_folder(spark, "compressed")
    compressed_index.build_compressed_index(spark, index_path, output_dir)
    return compressed_index.search_compressed(
        spark, output_dir, queries_path, output_dir
    ).select(_HIT_COLUMNS)


def incremental_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's upload and cell at training time and after streaming in all later uploads."""
    uploads_path, index_dir = *get_table_locations(
        data_dir, "index_records"
    ), work_folder(spark, "cells")
    initial_records = build_cell_index(
        spark, uploads_path, index_dir, before=INCREMENTAL_START
    ).records
    final_records = grow_cell_index(
        spark, uploads_path, index_dir, since=INCREMENTAL_START
    ).records
    baseline = initial_records.select(
        "id", F.col("seq").alias("start_seq"), F.col("cell").alias("start_cell")
    )
    return baseline.join(
        final_records.select("id", "seq", "cell", "score"), "id", "full"
    )


def record_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each record is retrieved across all logged queries."""
    queries = retrieval.filter_valid_queries(load(spark, data_dir, "question_log"))
    return retrieval.count_hits_per_record(
        queries, _load_searchable_records(spark, data_dir)
    )


def knn_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recall and cost of approximate search by the number of cells probed."""
    index = _build_cell_index(spark, data_dir)
    return retrieval.recall_by_probes(
        _load_valid_queries(spark, data_dir), index.records, index.centres
    )


def related_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's three approximate nearest neighbors from other sources."""
    index = _build_cell_index(spark, data_dir)
    return retrieval.find_related_records(index.records, index.centres)


def corpus_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records into ten themes, each with a representative record."""
    with cached(_load_searchable_records(spark, data_dir, "seq")) as records:
        return cells.assign_themes(records, cells.fit_cells(records, NUM_THEMES))


def _search_keywords(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return keywords.search_keywords(
        _load_queries(spark, data_dir), _load_index(spark, data_dir, "content"), k
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top three records by BM25 score."""
    return _search_keywords(spark, data_dir, retrieval.DEFAULT_TOP_K).select(
        _HIT_COLUMNS
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top three records by reciprocal rank fusion of vector and keyword search."""
    vector_hits = retrieval.nearest(
        _load_valid_queries(spark, data_dir),
        _load_searchable_records(spark, data_dir),
        keywords.FUSION_DEPTH,
    )
    fused_hits = keywords.fuse_rankings(
        vector_hits, _search_keywords(spark, data_dir, keywords.FUSION_DEPTH)
    )
    return fused_hits.select(*_HIT_COLUMNS, "vector_rank", "keyword_rank")


def semantic_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each query's fifty nearest records with a text relevance model and return the top three."""
    queries = _load_valid_queries(spark, data_dir)
    candidates = answers.find_nearest_records(
        spark, *get_table_locations(data_dir, "index_records"), queries, RERANK_DEPTH
    )
    reranked = rerank(
        candidates.join(queries.select("query_id", "question"), "query_id"),
        retrieval.DEFAULT_TOP_K,
    )
    return reranked.select(*_HIT_COLUMNS, "vector_rank", "relevance", "title")


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each query's hits into a single context string."""
    query_hits = prompts.gather_hits(
        _load_queries(spark, data_dir), knn_exact(spark, data_dir)
    )
    return query_hits.select(
        "query_id",
        F.size("hits").alias("n_hits"),
        prompts.sourced_context().alias("context"),
    )


def _build_prompt_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.gather_hits(
        prompts.with_wording(_load_queries(spark, data_dir)), knn_exact(spark, data_dir)
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report prompt, a summary prompt and chat messages from each query and its hits."""
    return _build_prompt_inputs(spark, data_dir).select(
        "query_id",
        prompts.report_prompt().alias("report_prompt"),
        prompts.summary_prompt().alias("summary_prompt"),
        prompts.chat_messages().alias("messages"),
    )


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's prompt, the ids of its context records and the model's answer."""
    query_prompts = _build_prompt_inputs(spark, data_dir).select(
        "query_id",
        "question",
        F.col("hits.id").alias("hit_ids"),
        prompts.report_prompt().alias("prompt"),
    )
    return answers.answer_prompts(query_prompts, work_folder(spark, "answers"))


def chat_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each query with a chat model, using exact search for context."""
    input_paths = get_table_locations(data_dir, "index_records", "questions")
    return answers.answer_chat(spark, *input_paths, work_folder(spark, "answers")).drop(
        "scores"
    )


def point_in_time_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged query from the index as of query time, reusing answers when question and context match."""
    input_paths = get_table_locations(data_dir, "question_log", "index_records")
    return live_answers.answer_live(
        spark, *input_paths, work_folder(spark, "live"), input_ends=True
    )


def answers_after_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's hits and answer using half-dimension embeddings, alongside its hits in the old index."""
    input_paths = get_table_locations(data_dir, "index_records", "questions")
    new_answers = answers.switch_model(
        spark, *input_paths, work_folder(spark, "switch"), embedder=FoldedEmbedder()
    )
    old_hits = retrieval.nearest(
        _load_valid_queries(spark, data_dir), _load_searchable_records(spark, data_dir)
    ).groupBy("query_id")
    old_hit_ids = old_hits.agg(
        F.sort_array(F.collect_list(F.struct("hit_rank", "id")))["id"].alias(
            "old_hit_ids"
        )
    )
    comparison = new_answers.join(old_hit_ids, "query_id", "left").withColumn(
        "old_hit_ids", F.coalesce("old_hit_ids", F.array())
    )
    return comparison.select(
        "query_id", "question", "n_dims", "hit_ids", "scores", "old_hit_ids", "answer"
    )


def sourced_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each query using approximate search, citing source URLs and symbols."""
    input_paths = get_table_locations(data_dir, "index_records", "questions")
    return answers.answer_with_sources(
        spark, *input_paths, work_folder(spark, "answers")
    )


def batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a report for each query from the pages linked in the news archive, with one row per chunk used."""
    input_paths = get_table_locations(data_dir, "news_lines", "questions")
    fetcher = recorded_web(spark, data_dir)
    reports = answers.write_reports(
        spark, *input_paths, work_folder(spark, "reports"), web=fetcher
    )
    citations = reports.select(
        "query_id", "question", "prompt", "answer", F.inline("hits")
    )
    return citations.select(
        "query_id",
        "hit_rank",
        "question",
        "url",
        "chunk_index",
        "score",
        "prompt",
        "answer",
    )


def standing_question_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for uploads that closely match a previously submitted query."""
    input_paths = get_table_locations(data_dir, "index_records", "questions")
    return answers.alert_standing_questions(
        spark, *input_paths, work_folder(spark, "alerts")
    )
