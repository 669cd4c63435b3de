"""A batch of whole texts as arrays of characters and hashed words, for the work inside a task."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kinds of characters. Words are made of the kinds from DIGIT on, and an ideograph is a word of its own.
SPACE, NEWLINE, STOP, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER, IDEOGRAPH = KINDS = (
    range(9)
)

_SLICE_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_ROLLING_HASH_LENGTH = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _kind(char: str) -> int:
    category = unicodedata.category(char)
    if category == "Lo" and unicodedata.east_asian_width(char) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if char.isspace():
        return NEWLINE if char in "\n\r\v\f\x85\u2028\u2029" else SPACE
    return (
        STOP
        if char in ".!?。！？"
        else {"N": DIGIT, "P": PUNCTUATION}.get(category[0], SYMBOL)
    )


# The tables end with the first ideograph of plane 2, which stands for all later code points.
_LOOKUP_CODE_POINTS = range(0x20001)
_CHAR_KIND_TABLE = np.fromiter(
    (_kind(chr(code)) for code in _LOOKUP_CODE_POINTS), np.uint8
)
_LOWERCASE_OFFSETS = np.fromiter(
    (ord(chr(code).lower()[0]) - code for code in _LOOKUP_CODE_POINTS), np.int32
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorize_with_counts(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's group, and for each group its size and one of its places."""
    groups, distinct = pd.factorize(keys)
    examples = np.empty(len(distinct), np.int64)
    examples[groups] = np.arange(len(keys))
    return groups, np.bincount(groups), examples


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A list per row of the matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on, for as many positions as have that many."""
    count = max(len(hashes) - width + 1, 0)
    rolled = np.full(count, width, np.uint64)
    for step in range(width):
        rolled *= np.uint64(_HASH_BASE)
        rolled += hashes[step : step + count]
    return mix64(rolled)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """A hash of the values of each span, which does not depend on where the span stands."""
    powers = np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    to_origin = pow(_HASH_BASE, -len(hashes), 1 << 64)
    return mix64(
        (sums[stops] - sums[starts]) * powers[::-1][starts] * np.uint64(to_origin)
    )


def slice_by_size(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of whole rows of about that total size, which keep working arrays small whatever the Arrow batch size."""
    cuts = [
        *np.flatnonzero(
            np.diff(np.cumsum(sizes + 1, dtype=np.int64) // size, prepend=-1)
        ).tolist(),
        len(sizes),
    ]
    return map(slice, cuts, cuts[1:])


def slice_texts(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), size)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the size of their ``text``."""
    return (
        batch[part] for batch in batches for part in slice_texts(batch["text"], size)
    )


class Words:
    """The words of several texts that are laid end to end, each text closed by a line feed.

    Word ``i`` covers ``letters[starts[i]:ends[i]]``, has the 64-bit hash ``hashes[i]`` and belongs to text
    ``owners[i]``. Text ``t`` begins at letter ``origins[t]`` and has ``counts[t]`` words from word ``bounds[t]`` on.
    """

    def __init__(
        self,
        letters: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        lengths: list[int],
    ):
        self.letters = letters
        self.starts = starts
        self.ends = ends
        self.origins = lengths_to_offsets(np.array(lengths, np.int64) + 1)
        self.bounds = np.searchsorted(starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(lengths)), self.counts)

        self._powers = np.full(len(letters), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * self._powers, out=self._sums[1:])
        self.hashes = self.hash_between(starts, ends)
        # A polynomial modulo 2^64 has known collisions among long, regular strings.
        for word in np.flatnonzero(ends - starts > _MAX_ROLLING_HASH_LENGTH):
            self.hashes[word] = xxhash.xxh3_64_intdigest(
                letters[starts[word] : ends[word]]
            )

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of short runs of letters, which do not depend on where a run stands."""
        to_origin = np.uint64(pow(_HASH_BASE, -len(self.letters), 1 << 64))
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * to_origin
        )


class WhitespaceWords(Words):
    """Words as runs of anything but ASCII white space, with A to Z lower-cased. Positions count bytes."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        letters = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
        inside = (letters != 32) & ((letters < 9) | (letters > 13))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        super().__init__(
            letters, edges[::2], edges[1::2], [len(text) for text in encoded]
        )


def whitespace_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of ``BlankSeparated``, and their ``bounds``, for callers that need no positions.

    Words are read eight bytes at a time, which is faster and gives other hashes.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    letters = np.frombuffer(b"\n".join([*encoded, b" " * 8]).lower(), np.uint8)
    edges = np.flatnonzero(
        np.diff((letters != 32) & ((letters < 9) | (letters > 13)), prepend=False)
    )
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    eights = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))
    hashes = (
        eights[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    ) * np.uint64(_HASH_BASE) + lengths.view(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _MAX_ROLLING_HASH_LENGTH, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(hashes[longer]) + (
            eights[starts[longer] + done] & _BYTE_PREFIX_MASKS.take(left, mode="clip")
        )
        longer = longer.compress(left > 8)
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            letters[starts[word] : starts[word] + lengths[word]]
        )
    return mix64(hashes), np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


class UnicodeWords(Words):
    """Words as runs of letters and digits of any script, lower-cased. Positions count code points."""

    def __init__(self, texts: pa.Array):
        decoded = texts.to_pylist()
        letters = np.frombuffer(
            "\n".join([*decoded, ""]).encode("utf-32-le"), np.int32
        ).copy()
        self.kinds = _CHAR_KIND_TABLE.take(letters, mode="clip")
        capitals = np.flatnonzero(self.kinds == UPPER)
        letters[capitals] += _LOWERCASE_OFFSETS[letters[capitals]]

        inside = self.kinds >= DIGIT
        joining = inside & (self.kinds != IDEOGRAPH)
        continues = joining & np.roll(joining, 1)
        starts = np.flatnonzero(inside & ~continues)
        lasts = np.flatnonzero(inside & ~np.roll(continues, -1))
        super().__init__(
            letters.view(np.uint32), starts, lasts + 1, [len(text) for text in decoded]
        )


def unicode_word_hashes(words: str) -> np.ndarray:
    """The hashes under which ``Prose`` knows the words of a word list."""
    return UnicodeWords(pa.array([words])).hashes
