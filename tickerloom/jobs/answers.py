"""Jobs that answer questions from a search index and raise alerts when new uploads match saved questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.jobs.cell_index import build_cell_index, open_cell_index
from tickerloom.jobs.page_index import index_pages_batch
from tickerloom.jobs.search_index import embed_anew, read_index, with_texts
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.models.generation import (
    REPEATABLE,
    Generator,
    Sampling,
    quote_sources,
    with_answers,
)
from tickerloom.operators import prompts
from tickerloom.operators.index import filter_searchable, filter_valid_uploads
from tickerloom.operators.retrieval import (
    ALERT_MIN_SCORE,
    DEFAULT_TOP_K,
    filter_valid_queries,
    find_first_matches,
    nearest,
    nearest_in_cells,
)
from tickerloom.operators.similarity import SearchSpec, find_hits
from tickerloom.session import cached, materialize
from tickerloom.sources.model_tags import (
    ModelTag,
    read_model_tag,
    require_same_model,
    write_model_tag,
)
from tickerloom.sources.store import KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.sources.web import Fetcher
from tickerloom.streaming.runner import DRAIN, StreamOptions, run_stream, stream_table

ALERTS_SCHEMA = (
    "query_id bigint, id string, seq bigint, uploaded_at timestamp, score double"
)


def embed_questions(
    spark: SparkSession,
    questions: str,
    output: str,
    *,
    embedder: Embedder = OFFLINE_EMBEDDER,
) -> DataFrame:
    """Embed each question's text with the given model and write the result to ``<output>/questions``."""
    write_model_tag(spark, f"{output}/questions", embedder)
    questions_df = read_table(spark, questions, schemas.QUESTIONS_SCHEMA)
    return publish_snapshot(
        questions_df.withColumn("vector", embedding("question", embedder)),
        f"{output}/questions",
    )


def load_questions(
    spark: SparkSession, index: str, questions: str, embedder: Embedder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all questions and the subset whose vectors are valid for searching the index.

    If ``embedder`` is given, vectors are computed from the question text. Raises an error if the questions'
    embedding model or vector dimensions do not match the index.
    """
    questions_df = read_table(spark, questions, schemas.QUESTIONS_SCHEMA)
    index_model = read_model_tag(spark, index)
    query_model = embedder or read_model_tag(spark, questions)
    if query_model:
        require_same_model(index_model or ModelTag(), query_model, index)
    elif (
        index_model
        and not questions_df.isEmpty()
        and questions_df.filter(F.size("vector") == index_model.dimensions).isEmpty()
    ):
        raise ValueError(
            f"No question has a vector of {index_model.dimensions} values, as {index} does. Pass its embedder."
        )
    if embedder:
        questions_df = materialize(
            questions_df.withColumn("vector", embedding("question", embedder))
        )
    return questions_df, filter_valid_queries(
        questions_df, (index_model or ModelTag()).dimensions
    )


def find_nearest_records(
    spark: SparkSession, index: str, asking: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each question's ``k`` nearest index records by exact search, including ``content`` and ``meta``."""
    hits_df = nearest(
        asking, filter_searchable(read_index(spark, index, ["seq", "vector"])), k
    )
    return with_texts(hits_df, read_table(spark, index, schemas.UPLOADS_SCHEMA))


def answer_prompts(
    prompts_df: DataFrame,
    output: str,
    *,
    generator: Generator = quote_sources,
    sampling: Sampling = REPEATABLE,
) -> DataFrame:
    """Send each row's ``prompt`` to the model once, and write the rows with their answers to ``<output>/answers``."""
    answers_df = with_answers(
        prompts_df, prompts.as_messages(F.col("prompt")), generator, sampling
    )
    return publish_snapshot(answers_df, f"{output}/answers")


def answer_chat(
    spark: SparkSession,
    index: str,
    questions: str,
    output: str,
    *,
    k: int = DEFAULT_TOP_K,
    embedder: Embedder | None = None,
    generator: Generator = quote_sources,
    sampling: Sampling = REPEATABLE,
) -> DataFrame:
    """Answer each question from its ``k`` nearest records using a chat model, and write to ``<output>/answers``.

    If the index's ``embedder`` is given, the questions do not need precomputed vectors.
    """
    questions_df, valid_questions_df = map(
        prompts.with_wording, load_questions(spark, index, questions, embedder)
    )
    chats_df = prompts.gather_hits(
        questions_df, find_nearest_records(spark, index, valid_questions_df, k)
    ).select(
        "query_id",
        "question",
        F.col("hits.id").alias("hit_ids"),
        F.col("hits.score").alias("scores"),
        prompts.plain_context().alias("context"),
        prompts.chat_messages().alias("messages"),
    )
    return publish_snapshot(
        with_answers(chats_df, F.col("messages"), generator, sampling),
        f"{output}/answers",
    )


def switch_model(
    spark: SparkSession,
    index: str,
    questions: str,
    output: str,
    *,
    embedder: Embedder,
    k: int = DEFAULT_TOP_K,
    generator: Generator = quote_sources,
) -> DataFrame:
    """Re-embed an index into ``<output>/index`` with a new model, then embed and answer the questions against it.

    The old index is unchanged, so it can keep serving while the new answers in ``<output>/answers`` are evaluated.
    """
    embed_anew(spark, index, output, embedder=embedder)
    answers_df = answer_chat(
        spark,
        f"{output}/index",
        questions,
        output,
        k=k,
        embedder=embedder,
        generator=generator,
    )
    return answers_df.withColumn(
        "n_dims", F.lit(read_model_tag(spark, f"{output}/index").dimensions)
    )


def answer_with_sources(
    spark: SparkSession,
    index: str,
    questions: str,
    output: str,
    *,
    k: int = DEFAULT_TOP_K,
    embedder: Embedder | None = None,
    generator: Generator = quote_sources,
    sampling: Sampling = REPEATABLE,
) -> DataFrame:
    """Answer questions using approximate search, and write answers, source URLs and symbols to ``<output>/answers``.

    ``index`` should ideally be the output of ``build_cell_index``. Otherwise, a cell index is built in
    ``<output>/cells``.
    """
    questions_df, valid_questions_df = map(
        prompts.with_wording, load_questions(spark, index, questions, embedder)
    )
    cell_index = open_cell_index(spark, index) or build_cell_index(
        spark, index, f"{output}/cells"
    )
    vectors_df = cell_index.records.select("id", "seq", "cell", "vector")
    hits_df = with_texts(
        nearest_in_cells(valid_questions_df, vectors_df, cell_index.centres, k),
        cell_index.records,
    )
    prompts_df = prompts.gather_hits(questions_df, hits_df).select(
        "query_id",
        "question",
        F.size("hits").alias("n_hits"),
        F.col("hits.id").alias("hit_ids"),
        F.array_distinct(F.array_compact("hits.url")).alias("urls"),
        F.sort_array(F.array_distinct(F.flatten("hits.symbols"))).alias("symbols"),
        prompts.summary_prompt().alias("prompt"),
    )
    return answer_prompts(prompts_df, output, generator=generator, sampling=sampling)


def write_reports(
    spark: SparkSession,
    archive: str,
    questions: str,
    output: str,
    *,
    web: Fetcher,
    k: int = DEFAULT_TOP_K,
    embedder: Embedder = OFFLINE_EMBEDDER,
    generator: Generator = quote_sources,
    line_format: str = "parquet",
) -> DataFrame:
    """Index the pages that a news archive links to, then write a report per question to ``<output>/answers``."""
    index_df = index_pages_batch(
        spark, archive, output, web=web, embedder=embedder, line_format=line_format
    )
    chunks_df = index_df.withColumnRenamed("line_id", "seq")
    valid_questions_df = filter_valid_queries(
        embed_questions(spark, questions, output, embedder=embedder),
        embedder.dimensions,
    )
    vectors_df = filter_searchable(
        chunks_df.select("id", "seq", "url", "chunk_index", "vector")
    )
    hits_df = find_hits(
        valid_questions_df.select("query_id", "vector"),
        vectors_df,
        SearchSpec(k, ties=["url", "chunk_index"]),
    )
    hits_df = with_texts(hits_df, chunks_df)
    matched_df = prompts.gather_hits(valid_questions_df, hits_df).filter(
        F.size("hits") > 0
    )
    return answer_prompts(
        matched_df.withColumn("prompt", prompts.report_prompt()),
        output,
        generator=generator,
    )


def alert_standing_questions(
    spark: SparkSession,
    uploads: str,
    questions: str,
    output: str,
    *,
    min_score: float = ALERT_MIN_SCORE,
    embedder: Embedder | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Append to ``<output>/alerts`` when an upload matches an earlier question, once per question and record ID."""
    alerts_table = KeyedTable(
        spark, f"{output}/alerts", ALERTS_SCHEMA, ["id", "query_id"]
    )
    dimensions = (read_model_tag(spark, uploads) or ModelTag()).dimensions

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, valid_questions_df = load_questions(spark, uploads, questions, embedder)
        with cached(
            find_first_matches(
                valid_questions_df,
                filter_valid_uploads(batch_df, dimensions),
                min_score,
            )
        ) as matches_df:
            alerts_table.write(
                matches_df.join(
                    alerts_table.lookup(matches_df, before=batch_id),
                    alerts_table.key,
                    "left_anti",
                ),
                batch_id,
            )

    run_stream(
        stream_table(spark, uploads, schemas.UPLOADS_SCHEMA, options).drop(
            "content", "meta"
        ),
        process_batch,
        output,
        options,
    )
    return alerts_table.read()
