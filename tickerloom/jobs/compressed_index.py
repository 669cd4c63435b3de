"""An index of quantized vectors, so that a query reads only a few full-precision vectors.

A build writes the codes (partitioned by region, sorted by cell), the full vectors (bucketed by id), the cell sizes and
the codebook. A search scans the codes in a query's nearest cells and reranks the top candidates on the full vectors.
"""

import math
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.answers import load_questions
from tickerloom.jobs.search_index import read_index
from tickerloom.operators import codes
from tickerloom.operators.index import filter_searchable
from tickerloom.operators.retrieval import DEFAULT_TOP_K, nearest
from tickerloom.operators.similarity import SearchSpec, find_hits, rescore_candidates
from tickerloom.session import cached, materialize, scratch
from tickerloom.sources.model_tags import read_model_tag, write_model_tag
from tickerloom.sources.store import BatchTable, KeyedTable, publish_snapshot

SHORTLIST_SIZE = 50
CODES_SCHEMA = (
    "id string, seq bigint, code binary, fidelity double, cell int, region int"
)


def search_effort(n_records: int, shortlist: int = SHORTLIST_SIZE) -> int:
    """Return the minimum number of codes to scan per query, which grows with the square root of the index size."""
    return max(8 * shortlist, math.ceil(16 * math.sqrt(n_records)))


@dataclass(frozen=True)
class CompressedIndex:
    """The codebook and tables of a single index build."""

    codebook: codes.Codebook
    codes: DataFrame
    cell_sizes: DataFrame
    vectors: KeyedTable

    def shortlist(
        self, questions: DataFrame, n_candidates: int = SHORTLIST_SIZE
    ) -> DataFrame:
        """Return each query's top candidates, with their ``cell`` and a ``score`` estimated from their codes."""
        probe_cells = codes.cells_to_probe(
            self.codebook,
            self.cell_sizes,
            partial(search_effort, shortlist=n_candidates),
        )
        queries = materialize(
            questions.select("query_id", "vector", probe_cells.alias("groups"))
        )
        probe_regions = queries.select(F.explode("groups").alias("cell")).agg(
            F.collect_set(codes.coarse_centroid_id(F.col("cell")))
        )
        pruned_codes = self.codes.filter(F.col("region").isin(probe_regions.first()[0]))
        scorer = codes.make_approx_cosine_scorer(questions.sparkSession, self.codebook)
        candidates = pruned_codes.selectExpr(
            "id", "cell", "cell AS group", "code AS vector"
        )
        return find_hits(
            queries,
            candidates,
            SearchSpec(n_candidates, grouped=True, narrow=True, score=scorer),
            always_tile=True,
        )

    def nearest(
        self,
        questions: DataFrame,
        k: int = DEFAULT_TOP_K,
        shortlist: int = SHORTLIST_SIZE,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours, with exact cosine similarities."""
        candidates = materialize(self.shortlist(questions, max(shortlist, k)))
        return rescore_candidates(
            candidates, questions, self.vectors.lookup(candidates), k, near="cell"
        )


def _open_builds_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/builds", "folder string")


def _open_tables(
    spark: SparkSession, build_path: str
) -> tuple[BatchTable, BatchTable, BatchTable, KeyedTable]:
    return (
        BatchTable(spark, f"{build_path}/codebook", codes.CODEBOOK_SCHEMA),
        BatchTable(spark, f"{build_path}/codes", CODES_SCHEMA, partition_by=["region"]),
        BatchTable(spark, f"{build_path}/cells", "cell int, size bigint"),
        KeyedTable(
            spark,
            f"{build_path}/vectors",
            "id string, seq bigint, vector array<float>",
            ["id"],
        ),
    )


def open_compressed_index(spark: SparkSession, path: str) -> CompressedIndex:
    """Open the latest complete build at ``path``."""
    if (build := _open_builds_table(spark, path).read_last().first()) is None:
        raise FileNotFoundError(f"No compressed index was built at {path}.")
    codebook_table, codes_table, sizes_table, vectors_table = _open_tables(
        spark, f"{path}/{build.folder}"
    )
    return CompressedIndex(
        codes.read_codebook(codebook_table.read()),
        codes_table.read(),
        sizes_table.read(),
        vectors_table,
    )


def build_compressed_index(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    code_bytes: int = codes.CODE_BYTES,
    sample_rows: int = codes.SAMPLE_ROWS,
) -> CompressedIndex:
    """Train a codebook on at most ``sample_rows`` vectors of an index, and encode all its searchable records."""
    write_model_tag(spark, output, read_model_tag(spark, index))
    folder = f"build-{uuid.uuid4().hex}"
    codebook_table, codes_table, sizes_table, vectors_table = _open_tables(
        spark, f"{output}/{folder}"
    )
    records = vectors_table.write(
        filter_searchable(read_index(spark, index, ["seq", "vector"]))
    )
    codebook = codes.train_codebook(records, code_bytes, sample_rows)
    codebook_table.write(codes.codebook_to_df(spark, codebook))
    encoded = (
        codes.encode(records, codebook)
        .drop("vector")
        .withColumn("region", codes.coarse_centroid_id(F.col("cell")))
    )
    written_codes = codes_table.write(
        encoded.hint("rebalance", "region").sortWithinPartitions("region", "cell")
    )
    cell_sizes = sizes_table.write(
        written_codes.groupBy("cell").agg(F.count("*").alias("size"))
    )
    # Register the build last, so that an incomplete build is never opened.
    _open_builds_table(spark, output).write(
        spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder"))
    )
    return CompressedIndex(codebook, written_codes, cell_sizes, vectors_table)


def _report_size_and_recall(index: CompressedIndex, queries: DataFrame) -> DataFrame:
    """Compute the size of the compressed index and its recall against exact search."""
    approx_hits = index.nearest(queries).select(
        "query_id", "id", F.lit(1).alias("found")
    )
    comparison = nearest(queries, index.vectors.read()).join(
        approx_hits, ["query_id", "id"], "left"
    )
    n_hits, recall = comparison.agg(F.count("*"), F.avg(F.zeroifnull("found"))).first()
    return index.codes.agg(
        F.count("*").alias("n_records"),
        F.zeroifnull(F.sum(F.octet_length("code"))).alias("code_bytes"),
        F.lit(index.codebook.n_bytes).cast("bigint").alias("codebook_bytes"),
        F.avg("fidelity").alias("mean_fidelity"),
        F.lit(n_hits).cast("bigint").alias("n_true_hits"),
        F.lit(recall).cast("double").alias("recall"),
    )


def compress_index(
    spark: SparkSession,
    index: str,
    questions: str,
    output: str,
    *,
    code_bytes: int = codes.CODE_BYTES,
    sample_rows: int = codes.SAMPLE_ROWS,
) -> DataFrame:
    """Build a compressed index, and write its size and its recall on ``questions`` to ``<output>/report``.

    The questions are used only for evaluation. Returns each record's code and reconstructed vector.
    """
    compressed_index = build_compressed_index(
        spark, index, output, code_bytes=code_bytes, sample_rows=sample_rows
    )
    with scratch(spark), cached(load_questions(spark, index, questions)[1]) as queries:
        publish_snapshot(
            _report_size_and_recall(compressed_index, queries), f"{output}/report"
        )
    return codes.with_reconstructed_vectors(
        compressed_index.codes, compressed_index.codebook
    ).select("id", "seq", "code", "restored", "fidelity")


def search_compressed(
    spark: SparkSession,
    index: str,
    questions: str,
    output: str,
    *,
    k: int = DEFAULT_TOP_K,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Write each query's approximate ``k`` nearest neighbours in a compressed index to ``<output>/hits``."""
    with scratch(spark):
        hits = open_compressed_index(spark, index).nearest(
            load_questions(spark, index, questions)[1], k, shortlist
        )
        return publish_snapshot(
            hits.select("query_id", "hit_rank", "id", "seq", "score"), f"{output}/hits"
        )
