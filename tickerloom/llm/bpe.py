"""Byte-pair encoding (BPE) and decoding. Token ids match the tokenizers library with no special tokens added.

The most frequent words in the corpus are encoded once and compiled into a transducer that each worker memory-maps.
Words missing from this lexicon fall back to exact BPE merging, so the lexicon affects speed but never the result.

Rows are processed independently: duplicate rows get identical results, and row ids and other columns are
unconstrained. Null text encodes to no tokens, and null token ids decode to an empty string. Text is never truncated.
Empty input produces empty output. An input column with the same name as an output column is overwritten.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.lexicon import Lexicon, compile_lexicon
from tickerloom.llm.merges import (
    BpeMerger,
    PreTokenizer,
    read_settings,
    build_decode_table,
)
from tickerloom.llm.steps import select_most_frequent, stored, sanitized_text
from tickerloom.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    slice_texts,
    split_batches,
)
from tickerloom.session import work_folder
from tickerloom.sources.folders import Folder

MAX_LEXICON_WORDS = 1 << 16

_MAX_LEXICON_WORD_LENGTH = 64
_SLICE_BYTES = 1 << 21
_SLICE_TOKENS = 1 << 18

_Arrays = Iterator[pa.Array]


def _get_bytes_and_offsets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) binary array."""
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    return np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _group_values_by_index(
    n_groups: int, *pairs: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(values, group_ids)`` pairs and return the values stably sorted by group, with group offsets."""
    values, group_ids = map(np.concatenate, zip(*pairs))
    return values[group_ids.argsort(kind="stable")], lengths_to_offsets(
        np.bincount(group_ids, minlength=n_groups)
    )


def _count_words(
    splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, _ = splitter.words(splitter.parts(batch["text"].to_pylist())[0])
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _encode_texts(
    texts: pa.Array, splitter: PreTokenizer, lexicon: Lexicon, merger: BpeMerger
) -> pa.Array:
    segments, delimiter_ids, n_segments = splitter.parts(texts.to_pylist())
    words, segment_ids = splitter.words(segments)
    words = words.dictionary_encode()
    data, offsets = _get_bytes_and_offsets(words.dictionary)

    hits = lexicon.look_up(data, offsets)
    misses = np.flatnonzero(np.bincount(hits[1], minlength=len(offsets) - 1) == 0)
    merged_ids, miss_indices = merger.encode(
        data, offsets[misses], np.diff(offsets)[misses]
    )
    ids, id_offsets = _group_values_by_index(
        len(offsets) - 1, hits, (merged_ids, misses[miss_indices])
    )

    word_indices = words.indices.to_numpy()
    delimiter_ids = np.array(delimiter_ids, np.int32)
    lengths = np.diff(id_offsets)[word_indices]
    word_tokens = ids[concat_ranges(id_offsets[word_indices], lengths)], np.repeat(
        segment_ids, lengths
    )
    ids, id_offsets = _group_values_by_index(
        len(segments),
        word_tokens,
        (delimiter_ids[delimiter_ids >= 0], np.flatnonzero(delimiter_ids >= 0)),
    )
    return pa.ListArray.from_arrays(id_offsets[lengths_to_offsets(n_segments)], ids)


def _compile_lexicon_batches(
    merger: BpeMerger, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words in (words for batch in batches for words in batch["words"].to_pylist()):
        data, offsets = _get_bytes_and_offsets(pa.array(words, pa.binary()))
        ids, id_offsets = _group_values_by_index(
            len(words), merger.encode(data, offsets[:-1], np.diff(offsets))
        )
        encodings = map(tuple, pa.ListArray.from_arrays(id_offsets, ids).to_pylist())
        yield pa.record_batch(
            {"contents": [compile_lexicon(dict(zip(words, encodings)))]}
        )


def build_lexicon(
    docs_df: DataFrame, tokenizer_path: str, max_words: int = MAX_LEXICON_WORDS
) -> str:
    """Compile up to ``max_words`` of the most frequent words in ``text`` and return the lexicon file's shared path."""
    settings = read_settings(tokenizer_path)
    texts_df = docs_df.select(sanitized_text().alias("text"))
    counts_df = texts_df.mapInArrow(
        partial(_count_words, PreTokenizer(settings)), "word binary, count long"
    )
    counts_df = (
        counts_df.filter(F.length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top_words_df = select_most_frequent(
        stored(counts_df.filter("count > 1")), max_words
    ).agg(F.collect_list("word").alias("words"))
    ((contents,),) = top_words_df.mapInArrow(
        partial(_compile_lexicon_batches, BpeMerger(settings)), "contents binary"
    ).collect()
    # Spark identifies files distributed to executors by file name only, so the name must be unique.
    folder = work_folder(docs_df.sparkSession, "lexicon")
    filename = f"{uuid.uuid4().hex}.fst"
    Folder(docs_df.sparkSession, folder).write_bytes(filename, bytes(contents))
    return f"{folder}/{filename}"


def _make_encoder(
    docs_df: DataFrame, tokenizer_path: str, lexicon_path: str | None
) -> Callable[[_Arrays], _Arrays]:
    """Return an executor-side function that encodes texts into token id lists, one slice at a time."""
    lexicon_path = lexicon_path or build_lexicon(docs_df, tokenizer_path)
    docs_df.sparkSession.sparkContext.addFile(lexicon_path)
    settings = read_settings(tokenizer_path)
    splitter = PreTokenizer(settings)
    merger = BpeMerger(settings)

    def encode_batches(batches: _Arrays) -> _Arrays:
        lexicon = Lexicon(SparkFiles.get(lexicon_path.rpartition("/")[2]))
        for texts in batches:
            for row_slice in slice_texts(texts, _SLICE_BYTES):
                yield _encode_texts(texts[row_slice], splitter, lexicon, merger)

    return encode_batches


def encode(
    docs_df: DataFrame, tokenizer_path: str, lexicon_path: str | None = None
) -> DataFrame:
    """Tokenize ``text`` and add the token ids as an ``ids`` column.

    ``lexicon_path`` must come from ``build_lexicon`` with the same tokenizer. By default, a lexicon is built from
    ``docs_df``.
    """
    return docs_df.withColumn(
        "ids",
        F.arrow_udf(_make_encoder(docs_df, tokenizer_path, lexicon_path), "array<int>")(
            sanitized_text()
        ),
    )


def _decode_token_ids(
    id_lists: pa.Array, decode_table: pa.Array, separator: bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    offsets -= np.searchsorted(
        pc.indices_nonzero(tokens.is_null()).to_numpy().view(np.int64), offsets
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()),
        pa.scalar(separator, decode_table.type),
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens and skipping null and unknown ids."""
    decode_table, separator = build_decode_table(read_settings(tokenizer_path))

    @F.arrow_udf("string")
    def decode_udf(batches: _Arrays) -> _Arrays:
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_TOKENS
            ):
                yield _decode_token_ids(id_lists[row_slice], decode_table, separator)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, lexicon_path: str | None = None
) -> DataFrame:
    """Encode and decode ``text``, adding ``packed_ids`` (little-endian 32-bit integers) and ``decoded`` columns.

    This runs ``encode`` and then ``decode`` in one Python worker instead of two, which halves memory usage per task.
    """
    encode_batches, (decode_table, separator) = _make_encoder(
        docs_df, tokenizer_path, lexicon_path
    ), build_decode_table(read_settings(tokenizer_path))

    @F.arrow_udf("struct<packed_ids binary, decoded string>")
    def round_trip_udf(batches: _Arrays) -> _Arrays:
        for id_lists in encode_batches(batches):
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists],
                pa.binary(),
            )
            yield pa.StructArray.from_arrays(
                [packed, _decode_token_ids(id_lists, decode_table, separator)],
                ["packed_ids", "decoded"],
            )

    result = round_trip_udf(sanitized_text())
    return docs_df.withColumns(
        {"packed_ids": result.packed_ids, "decoded": result.decoded}
    )
