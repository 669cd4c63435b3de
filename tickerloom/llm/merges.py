"""Pre-tokenization and byte-pair encoding (BPE) merges, as configured by a tokenizer file."""

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tickerloom.llm.words import lengths_to_offsets, concat_ranges

# Byte-level vocabularies map these bytes to their own code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_TO_LATIN_1 = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Settings of tokenizers that lowercase text and drop whitespace. These use the vectorised fast path for splitting.
_LOWERCASE_WORD_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SPACE, _LETTER, _NUMBER, _OTHER, _UNSETTLED = range(5)

_NO_MERGE = np.iinfo(np.int32).max
_MAX_MATRIX_WORD_LENGTH = 48


def _classify_char(char: str) -> int:
    """Return the character class, or ``_UNSETTLED`` if it changed since Unicode 3.2 and may vary between libraries."""
    category = unicodedata.category(char)
    old_category = unicodedata.ucd_3_2_0.category(char)
    if category == "Cn" or category[0] != old_category[0] and category != "So":
        return _UNSETTLED
    if char.lower() != char and _classify_char(char.lower()[0]) == _UNSETTLED:
        return _UNSETTLED
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER)


_CHAR_CLASS_TABLE = np.array(
    [*(_classify_char(chr(code)) for code in range(0x20000)), _UNSETTLED], np.uint8
)


def _classify_chars(text: str) -> np.ndarray:
    return _CHAR_CLASS_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def read_settings(path: str) -> dict:
    """Load a ``tokenizers`` file. Only plain byte-level BPE is accepted, as other types would tokenize differently."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model = settings["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[name]
            for token in settings["added_tokens"]
            for name in unsupported_options
        )
        or '"ByteLevel"' not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return settings


def build_decode_table(settings: dict) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator. Without a decoder, tokens are emitted verbatim."""
    tokens_by_id = {
        token_id: token for token, token_id in settings["model"]["vocab"].items()
    }
    bytes_by_id = {
        token_id: _token_to_bytes(token) if settings["decoder"] else token.encode()
        for token_id, token in tokens_by_id.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    table = pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )
    return table, b"" if settings["decoder"] else b" "


class PreTokenizer:
    """Splits texts into special tokens and normalised words."""

    def __init__(self, settings: dict):
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._lower_case_words = all(
            settings[name] == value for name, value in _LOWERCASE_WORD_SETTINGS.items()
        )
        preprocessing_settings = settings | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(preprocessing_settings))

    def parts(self, texts: Iterable[str]) -> tuple[list[str], list[int], list[int]]:
        """Split on special tokens. Return the spans, the token id after each (or -1), and the span count per text."""
        spans, special_ids, span_counts = [], [], []
        for text in texts:
            parts = self._specials.split(text)
            spans += parts[::2]
            special_ids += [*(self._special_ids[token] for token in parts[1::2]), -1]
            span_counts.append(len(parts) // 2 + 1)
        return spans, special_ids, span_counts

    def _library_words(self, text: str) -> list[bytes]:
        normalized = (
            self._library.normalizer.normalize_str(text)
            if self._library.normalizer
            else text
        )
        return [
            _token_to_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def words(self, spans: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as bytes and each word's span index. Word order is preserved within a span."""
        fast_path_mask = [
            self._lower_case_words
            and (text.isascii() or _classify_chars(text).max() < _UNSETTLED)
            for text in spans
        ]
        # The tokenizers library lowercases each character independently, so it never produces a final sigma.
        normalized = [
            (
                unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                if use_fast_path
                else ""
            )
            for text, use_fast_path in zip(spans, fast_path_mask)
        ]
        words, span_indices = _lower_case_words(normalized)
        fallback_words = [
            [] if use_fast_path else self._library_words(text)
            for text, use_fast_path in zip(spans, fast_path_mask)
        ]
        fallback_words = pa.array(fallback_words, pa.list_(pa.large_binary()))
        return pa.concat_arrays([words, fallback_words.flatten()]), np.append(
            span_indices, fallback_words.value_parent_indices()
        )


def _lower_case_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    joined = " ".join([*texts, ""])
    char_classes = _classify_chars(joined)
    data = joined.encode()
    is_start = (char_classes != np.roll(char_classes, 1)) | (char_classes == _NUMBER)
    for contraction in _CONTRACTION.finditer(joined):
        if is_start[contraction.start()]:
            is_start[contraction.start() + 1], is_start[contraction.end()] = False, True
    starts = np.flatnonzero(is_start)
    offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[starts], len(data)
    )
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    is_word = char_classes[starts] != _SPACE
    bounds = np.searchsorted(
        starts[is_word], lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return runs.filter(is_word), np.repeat(np.arange(len(texts)), np.diff(bounds))


class BpeMerger:
    """Repeatedly merges a word's lowest-ranked adjacent pair (leftmost on ties) until no merge rule applies."""

    def __init__(self, settings: dict):
        vocab = settings["model"]["vocab"]
        suffix = settings["model"].get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        ]
        self._inner = np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in _BYTE_TO_CHAR], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (pair_indices & _NO_MERGE).astype(np.int32).reshape(left.shape)

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given position in each row. Only the two adjacent ranks need to be recomputed."""
        rows = np.arange(len(positions))
        is_before = np.arange(ranks.shape[1]) < positions[:, None]
        symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
        symbols[rows, positions] = self._merged[ranks[rows, positions]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pos in positions - 1, positions:
            rows = np.flatnonzero((pos >= 0) & (pos < ranks.shape[1]))
            ranks[rows, pos[rows]] = self._ranks(
                symbols[rows, pos[rows]], symbols[rows, pos[rows] + 1]
            )
        return symbols, ranks

    def _merge_long(
        self, symbols: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        """Apply BPE merges to a single word of any length, using a heap over a doubly linked list."""
        symbols = [*symbols, -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return (
                rank_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        def push_candidates(positions: Iterable[int]) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(len(symbols)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates([prev_pos[pos], pos])
        return [symbol for symbol in symbols if symbol >= 0]

    def encode(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the given words of ``data``. Return token ids, in order within each word, and their word indices.

        Words of equal length are merged as one matrix. Each merge shortens them by one, so they join the next batch.
        """
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._inner[data[concat_ranges(starts, lengths)]]
        byte_ids[offsets[1:] - 1] = self._final[data[starts + lengths - 1]]

        results = [(byte_ids[:0], offsets[:0])]
        if len(long_word_indices := np.flatnonzero(lengths > _MAX_MATRIX_WORD_LENGTH)):
            rank_by_pair = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
            for word_index in long_word_indices:
                ids = self._merge_long(
                    byte_ids[offsets[word_index] : offsets[word_index + 1]].tolist(),
                    rank_by_pair,
                )
                results.append((np.array(ids, np.int32), np.full(len(ids), word_index)))

        pending = []
        for length in range(
            min(lengths.max(initial=0), _MAX_MATRIX_WORD_LENGTH), 0, -1
        ):
            word_indices = np.flatnonzero(lengths == length)
            symbols = byte_ids[offsets[word_indices, None] + np.arange(length)]
            new_batch = (
                word_indices,
                symbols,
                self._ranks(symbols[:, :-1], symbols[:, 1:]),
            )
            word_indices, symbols, ranks = map(np.concatenate, zip(new_batch, *pending))
            is_done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            results.append(
                (symbols[is_done].ravel(), np.repeat(word_indices[is_done], length))
            )
            word_indices = word_indices[~is_done]
            symbols = symbols[~is_done]
            ranks = ranks[~is_done]
            pending = (
                [
                    (
                        word_indices,
                        *self._merge_once(symbols, ranks, ranks.argmin(axis=1)),
                    )
                ]
                if len(word_indices)
                else []
            )
        return tuple(map(np.concatenate, zip(*results)))
