"""Corpus queries that run each operator on a full table from a data directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import bpe
from tickerloom.llm.clustering import cluster_vectors
from tickerloom.llm.decontamination import flag_contamination
from tickerloom.llm.filter_audit import audit_text_filters
from tickerloom.llm.jaccard import jaccard_components
from tickerloom.llm.quality import fit_quality, score_quality
from tickerloom.llm.repeats import RepeatConfig, remove_repeats
from tickerloom.llm.secret_scan import BASE_RULES, find_secrets
from tickerloom.llm.simhash import simhash_components
from tickerloom.llm.suffix_tree import fit_suffix_tree, score_texts
from tickerloom.llm.top_k import quantise, top_inner_products
from tickerloom.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tickerloom.llm.url_filter import SiteRule, classify_urls
from tickerloom.session import repartition_small_scan
from tickerloom.sources.tables import get_table_locations

TOKENIZER = "word_bpe_49k.json"
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table from ``sf_dir``."""
    return spark.read.parquet(*get_table_locations(sf_dir, name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(table(spark, sf_dir, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_components(_load_documents(spark, sf_dir), words=3, threshold=0.9)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_load_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL, falling back to the terms in the URL."""
    classified = classify_urls(table(spark, sf_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on six of seven folds."""
    docs = _load_documents(spark, sf_dir)
    held_out = _in_fold(7, 2)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        _load_documents(spark, sf_dir), resolve_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of one of five folds for validation."""
    docs = _load_documents(spark, sf_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality(docs, table(spark, sf_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", "keep", "quality_score", held_out.alias("held_out")
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report each document's removed spans.

    An isolated short line found in few documents may repeat by chance, so it is kept and listed in ``short_repeats``.
    """
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    deduplicated = remove_repeats(
        _load_documents(spark, sf_dir), RepeatConfig(report=True)
    )
    metric_columns = ["n_passages", removed_chars.alias("removed_chars")]
    return deduplicated.select(
        "doc_id", *metric_columns, "removed", "text", "short_repeats"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every fiftieth embedding, quantised to steps of 1/256."""
    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labels of two of three folds."""
    docs = _load_documents(spark, sf_dir)
    held_out = _in_fold(3, 1)
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, sf_dir, "labels").filter(~held_out))
    )
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per source, what five text filters remove at each step of all 120 filter orderings."""
    return audit_text_filters(
        _load_documents(spark, sf_dir), table(spark, sf_dir, "labels")
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents connected by SimHash fingerprints (three-word shingles) within a Hamming distance of 2."""
    components = simhash_components(_load_documents(spark, sf_dir), words=3, radius=2)
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the 64-dimensional embeddings, quantised to steps of 1/1024, with k-means (k=8, ten iterations)."""
    embeddings = table(spark, sf_dir, "embeddings").filter(F.size("embedding") == 64)
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("vector")
    )
    return cluster_vectors(vectors, k=8, dimensions=64, passes=10, seed=3)
