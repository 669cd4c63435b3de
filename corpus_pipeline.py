"""From raw documents to training tokens: quality filter, near duplicates, benchmark leaks, secrets, encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve their input columns, including extra ones. Empty input produces empty output.
No stage truncates long texts, and each stage's intermediate tables are released once its output is written.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import bpe
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.quality import drop_low_quality, fit_quality
from tickerloom.llm.queries import table, resolve_tokenizer_path
from tickerloom.llm.secret_scan import mask_secrets
from tickerloom.session import (
    build_session,
    scratch,
    repartition_small_scan,
    work_folder,
)
from tickerloom.sources.folders import Folder, generate_staging_name

_MANIFEST_FILE = "_origin.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier rejects. Null text counts as empty; without labels, keep all rows."""
    docs = repartition_small_scan(docs)
    return drop_low_quality(docs, fit_quality(docs, table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest ID per near-duplicate cluster (five-word shingles, 0.8 Jaccard).

    Documents with no words or a null ID never match and are retained.
    """
    return drop_near_duplicates(repartition_small_scan(docs), words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document ID that contains a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        repartition_small_scan(docs), table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, leaving it unchanged for null text. No rows are dropped."""
    return mask_secrets(repartition_small_scan(docs)).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``. Null text yields no tokens."""
    encoded_df = bpe.encode(repartition_small_scan(docs), resolve_tokenizer_path())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in ``<output>/<stage>``.

    Each stage's output is committed atomically, and an interrupted run resumes after the last completed stage, so
    the input must not change between runs. Raise ValueError if ``output`` was created for other tables or stages.
    """
    docs = table(spark, sf_dir, "documents")
    output_folder = Folder(spark, output)
    manifest = {
        "tables": Folder(spark, sf_dir).full_path(),
        "stages": [name for name, _ in STAGES],
    }
    if not output_folder.has(_MANIFEST_FILE):
        output_folder.write_json(_MANIFEST_FILE, manifest)
    elif output_folder.read_json(_MANIFEST_FILE) != manifest:
        raise ValueError(f"{output} holds a run over other tables or stages.")
    for name, stage in STAGES:
        if not output_folder.has(name):
            staging_name = generate_staging_name()
            with scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{staging_name}")
            output_folder.rename(staging_name, name)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned, tokenized corpus, writing stage outputs to a new directory in the shared work folder."""
    return run_pipeline(spark, sf_dir, work_folder(spark, "corpus"))


def main() -> None:
    """Run or resume the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    args = parser.parse_args()
    spark = build_session()
    run_pipeline(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count(), sep="\t")


if __name__ == "__main__":
    main()
