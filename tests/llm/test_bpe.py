"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tickerloom.llm import bpe, queries
from tickerloom.llm.lexicon import Lexicon, compile_lexicon
from tickerloom.llm.merges import PreTokenizer, read_settings
from tickerloom.llm.words import lengths_to_offsets

TEXT_FRAGMENTS = [
    *"the The ing s t re ll d ' '' 's 'RE ! ?! 1 23 ½ é e\u0301 İ Σ ΟΔΟΣ ẞ 漢字 한 😀 \U00020000 \u1e9e \ua7cb".split(),
    *[
        " ",
        " ",
        "\n",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u180e",
        "\u200b",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    texts += [
        None,
        "",
        "a" * 47,
        "a" * 48,
        "a" * 49,
        "=" * 30_000,
        generate_text(1, 300).replace(" ", ""),
        generate_text(2, 40_000),
    ]
    docs = create_documents_df(
        spark, ((None, text) for text in texts), ["ids", "decoded", "word"]
    )
    reference = Tokenizer.from_file(path)
    for text, row in zip(
        texts, bpe.decode(bpe.encode(docs, path), path).collect(), strict=True
    ):
        assert row.ids == reference.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (text or "")


def test_pre_tokenizer_matches_reference_across_code_points():
    settings = read_settings(queries.resolve_tokenizer_path())
    # A nested Sequence normalizer is equivalent but not recognised, which forces the fallback to the library.
    fallback_settings = settings | {
        "normalizer": {"type": "Sequence", "normalizers": [settings["normalizer"]]}
    }
    texts = [
        f"a{chr(code_point)}\u0323!{chr(code_point)}"
        for code_point in [*range(0xD800), *range(0xE000, 0x20010)]
    ]
    (actual, text_indices), (expected, _) = PreTokenizer(settings).words(
        texts
    ), PreTokenizer(fallback_settings).words(texts)
    assert actual.take(text_indices.argsort(kind="stable")).equals(expected)


def test_lexicon_shares_suffixes_and_matches_only_known_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": (), b"s": (7,), b"ing": (8, 9)}
    ids_by_word = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "words").write_bytes(compile_lexicon(ids_by_word))
    lexicon = Lexicon(str(tmp_path / "words"))
    query_words = [*ids_by_word, b"wal", b"walkings", b"chalk"]
    ids, word_indices = lexicon.look_up(
        np.frombuffer(b"".join(query_words), np.uint8),
        lengths_to_offsets([len(word) for word in query_words]),
    )
    assert [tuple(ids[word_indices == i]) for i in range(len(query_words))] == [
        ids_by_word.get(word, ()) for word in query_words
    ]
    assert lexicon.n_states == 9


def test_handles_empty_input_empty_lexicon_and_unknown_ids(spark):
    path = queries.resolve_tokenizer_path()
    empty_df = create_documents_df(spark, [])
    lexicon = bpe.build_lexicon(empty_df, path)
    assert bpe.encode(empty_df, path, lexicon).isEmpty()
    encoded_df = bpe.encode(
        create_documents_df(spark, [(1, "The"), (2, None)]), path, lexicon
    )
    assert [row.ids for row in encoded_df.collect()] == [[518], []]
    round_trip_rows = bpe.round_trip(
        create_documents_df(spark, [(1, "The"), (2, None)], ["decoded"]), path, lexicon
    ).collect()
    assert [(row.packed_ids, row.decoded) for row in round_trip_rows] == [
        (struct.pack("<I", 518), "the</w>"),
        (b"", ""),
    ]
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([518, None, -1, 10**6, 518],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df, path).collect()] == [
        "",
        "the</w> the</w>",
    ]


def test_token_digests_match_reference(spark, corpus):
    reference = Tokenizer.from_file(queries.resolve_tokenizer_path())
    actual = collect_by_id(queries.token_digests(spark, corpus.folder))
    for doc in corpus.rows("documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
