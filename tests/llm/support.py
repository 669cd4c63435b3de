"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]


def words(seed: int, n_words: int) -> list[str]:
    """Generate seeded random words with very few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with a constant string column for each name in ``extra_columns``."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def collect_by_id(df: DataFrame, key_column: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``key_column``, asserting that the keys are unique."""
    rows = collect_rows(df)
    assert len({row[key_column] for row in rows}) == len(rows)
    return {row[key_column]: row for row in rows}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
