"""Build shingle sets and partition them into segments for the Jaccard join.

Sets of sizes a <= b with a similarity of at least t differ in at most (1 - t) / t * a shingles. If the hash range is
split into segments, at most that many segments can differ, so any larger selection includes one on which the sets match
(the pigeonhole principle). Both sets must be partitioned the same way, so sizes are grouped into bands. Each set is
partitioned for its own band, and also for the next lower band (``guest``) if it could match a set there.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.words import (
    WhitespaceWords,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)

_CHUNK_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    words = WhitespaceWords(texts)
    windows = window_hashes(words.hashes, width)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            sets.append(np.sort(windows[start : start + count - width + 1]))
        else:
            sets.append(
                window_hashes(words.hashes[start : start + count], max(count, 1))
            )
    hashes = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_indices[1:] != set_indices[:-1])
    return hashes[is_first], np.bincount(set_indices[is_first], minlength=len(sets))


class Segmentation(NamedTuple):
    """Segments of several sets: each segment's set index, number, size and signature, plus the shingles in order."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and the signature of that segment with the shingle deleted."""
        segment_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return segment_indices, self.signatures[segment_indices] - self.shingles


class JaccardSimilarity:
    """Jaccard similarity over word shingles, with size bands derived from the threshold."""

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        self.width = width
        self._over, self._under = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        upper_bounds = [0, 8]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(1.5, 1 / threshold)) + 1
            )
        self._tops = np.array(upper_bounds)

    def _most_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        return (self._under - self._over) * smaller_size // self._over

    def layout(
        self, sizes: np.ndarray, guest: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band, its segment count, and the number of differences that rules out a match in that band.

        Both counts are 0 for ineligible sets. Extra segments are allocated so that a set can skip those that are
        empty or contain only boilerplate.
        """
        bands = np.maximum(np.searchsorted(self._tops, sizes) - guest, 0)
        upper_bounds = self._tops[bands]
        is_eligible = (sizes > 0) & (sizes * self._over <= upper_bounds * self._under)
        n_segments = self._most_differences(upper_bounds) * 9 // 8 + 3
        return (
            bands,
            n_segments * is_eligible,
            (self._most_differences(np.minimum(sizes, upper_bounds)) + 1) * is_eligible,
        )

    def cut(self, hashes: np.ndarray, sizes: np.ndarray, guest: bool) -> Segmentation:
        """Partition sorted sets by hash range. A signature is a sum of hashes, so deleting a shingle subtracts it."""
        bands, n_segments, _ = self.layout(sizes, guest)
        shingles = hashes[np.repeat(n_segments > 0, sizes)]
        sizes = sizes * (n_segments > 0)
        offsets = lengths_to_offsets(n_segments)
        segment_indices = (
            (shingles >> 33).view(np.int64) * np.repeat(n_segments, sizes) >> 31
        ) + np.repeat(offsets[:-1], sizes)
        lengths = np.bincount(segment_indices, minlength=offsets[-1])
        sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])[
                lengths_to_offsets(lengths)
            ]
        )
        set_indices = np.repeat(np.arange(len(sizes)), n_segments)
        positions = concat_ranges(np.zeros_like(n_segments), n_segments)
        return Segmentation(
            set_indices,
            positions,
            lengths,
            sums + mix64((bands[set_indices] << 40 | positions).view(np.uint64)),
            shingles,
        )

    def links(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that meet the threshold, and the similarity matrix. Every text must have words.

        Compares the actual words rather than hashes, and computes all pairwise intersections with a matrix product.
        """
        shingle_ids, sets = {}, []
        for text in texts:
            words = text.lower().split()
            shingles = zip(
                *(words[offset:] for offset in range(min(self.width, len(words))))
            )
            sets.append(
                np.fromiter(
                    {
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    },
                    np.int64,
                )
            )
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        columns = np.concatenate(sets)
        is_shared = np.bincount(columns) > 1
        rows = rows[is_shared[columns]]
        columns = is_shared.cumsum()[columns[is_shared[columns]]] - 1

        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        n_shared = is_shared.sum()
        for chunk_start in range(0, n_shared, _CHUNK_COLUMNS):
            in_chunk = (columns >= chunk_start) & (
                columns < chunk_start + _CHUNK_COLUMNS
            )
            incidence = np.zeros(
                (len(sets), min(_CHUNK_COLUMNS, n_shared - chunk_start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        return (
            intersection_sizes * self._under >= union_sizes * self._over,
            intersection_sizes / union_sizes,
        )
