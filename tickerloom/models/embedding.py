"""Compute text embeddings with a pluggable model."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.models.lexical import terms
from tickerloom.schemas import DIMENSIONS

BATCH_SIZE = 24

_CALLS_PER_CHUNK = 8


class Embedder(Protocol):
    """An embedding model that is serialised to every task. Any connections should be opened lazily."""

    name: str
    dimensions: int

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Return one vector per text. Every input contains at least one alphanumeric character."""


@dataclass(frozen=True)
class HashingEmbedder:
    """Offline default using feature hashing (Weinberger et al., 2009). Similarity is lexical, not semantic."""

    name: str = "offline"
    dimensions: int = DIMENSIONS

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Return the square roots of relative term frequencies, giving unit vectors that down-weight repeated terms."""
        vectors = np.empty((len(texts), self.dimensions), np.float32)
        for row, text in enumerate(texts):
            hashes = np.fromiter(
                map(zlib.crc32, map(str.encode, terms(text))), np.int64
            )
            vectors[row] = np.bincount(
                hashes % self.dimensions, minlength=self.dimensions
            )
        return np.sqrt(vectors / vectors.sum(axis=1, keepdims=True))


OFFLINE_EMBEDDER = HashingEmbedder()


@dataclass(frozen=True)
class FoldedEmbedder:
    """A wrapper that halves a model's dimensionality by summing the two halves of each vector."""

    base: Embedder = OFFLINE_EMBEDDER

    @property
    def name(self) -> str:
        return f"{self.base.name}-folded"

    @property
    def dimensions(self) -> int:
        return self.base.dimensions // 2

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Return one vector per text."""
        return (
            np.asarray(self.base(texts), np.float32)
            .reshape(len(texts), 2, self.dimensions)
            .sum(axis=1)
        )


def _embed_texts(texts: pa.Array, embedder: Embedder, batch_size: int) -> pa.Array:
    # Deduplicate the texts so that each is sent to the model only once.
    encoded = texts.fill_null("").dictionary_encode()
    unique_texts = encoded.dictionary.to_pylist()
    embeddable_rows = [
        row for row, text in enumerate(unique_texts) if any(map(str.isalnum, text))
    ]
    vectors = np.zeros((len(unique_texts), embedder.dimensions), np.float32)
    for start in range(0, len(embeddable_rows), batch_size):
        rows = embeddable_rows[start : start + batch_size]
        vectors[rows] = embedder([unique_texts[row] for row in rows])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * embedder.dimensions
    return pa.ListArray.from_arrays(
        offsets, vectors[encoded.indices.to_numpy()].ravel()
    )


def embedding(
    text: Column | str,
    embedder: Embedder = OFFLINE_EMBEDDER,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Embed a text column. Nulls and texts with no alphanumeric characters get zero vectors without a model call."""

    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Embeddings are much larger than their input texts, so return them to Spark in smaller chunks.
        chunk_size = _CALLS_PER_CHUNK * batch_size
        for texts in batches:
            for start in range(0, len(texts), chunk_size):
                yield _embed_texts(
                    texts[start : start + chunk_size], embedder, batch_size
                )

    return F.arrow_udf(embed, "array<float>")(text)
