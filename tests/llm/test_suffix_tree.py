"""Tests that suffix tree scores match a pure Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    assign_fold,
    generate_text,
)
from tests.support import get_shuffle_write_bytes
from tickerloom.llm import queries, suffix_tree
from tickerloom.llm.steps import stored
from tickerloom.llm.suffix_tree import GrowthConfig, fit_suffix_tree, score_texts
from tickerloom.llm.words import whitespace_word_hashes
from tickerloom.session import scratch

END_TOKEN = b" "


def get_context_token_pairs(text: str | None, depth: int) -> list[tuple[tuple, bytes]]:
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return [
        (tuple(tokens[max(i - depth, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], config: GrowthConfig):
        self.depth = config.depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, word in get_context_token_pairs(text, config.depth):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][word] += 1
        self.totals = {
            context: word_counts.total() for context, word_counts in self.counts.items()
        }
        self.frequent = {
            context
            for context, total in self.totals.items()
            if context and total >= config.least_count
        }
        diverging = [
            context for context in self.frequent if self._diverges(context, config)
        ]
        self.retained = {
            context[start:]
            for context in [(), *diverging]
            for start in range(len(context) + 1)
        }

    def chance(self, context: tuple, word: bytes) -> float:
        word_counts = self.counts[context]
        total = self.totals[context]
        if not context:
            return (word_counts[word] + 1) / (total + len(word_counts) + 1)
        return (
            max(word_counts[word] - 1, 0)
            + len(word_counts) * self.chance(context[1:], word)
        ) / total

    def _diverges(self, context: tuple, config: GrowthConfig) -> bool:
        repeated_words = [
            word for word, count in self.counts[context].items() if count > 1
        ]
        prob_pairs = [
            (self.chance(context, word), self.chance(context[1:], word))
            for word in repeated_words
        ]
        prob_pairs.append(
            (
                1 - sum(prob for prob, _ in prob_pairs),
                1 - sum(parent_prob for _, parent_prob in prob_pairs),
            )
        )
        divergence = sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in prob_pairs
        )
        return divergence >= config.least_divergence and divergence * self.totals[
            context
        ] >= len(repeated_words)

    def scores(self, text: str | None) -> dict:
        pairs = get_context_token_pairs(text, self.depth)
        score = 0
        for context, word in pairs:
            while context not in self.retained:
                context = context[1:]
            score += math.log10(self.chance(context, word))
        return {
            "n_tokens": len(pairs),
            "n_known": sum(word in self.counts[()] for _, word in pairs),
            "base_score": sum(math.log10(self.chance((), word)) for _, word in pairs),
            "score": score,
        }


def test_scores_match_reference_for_any_local_key_limit(spark):
    rng = random.Random(1)
    phrases = [
        "a",
        "b",
        "C",
        "d",
        "É",
        "é",
        "new york city",
        "old york town",
        "x\u00a0y",
    ]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randint(0, 60))) for _ in range(400)
    ] + [None, "", "once"]
    config = GrowthConfig(depth=3, least_count=5)
    reference = ReferenceSuffixTree(texts, config)
    model = fit_suffix_tree(
        create_documents_df(spark, enumerate(texts), ["count"]), config
    )
    assert (b"new", b"york") in reference.retained and model.states.count() == len(
        reference.retained
    ) < len(reference.frequent)

    eval_texts = dict(
        enumerate([*texts, "unseen words in new york", "a b " * 100_000])
    ) | {None: "old york town"}
    for local_keys in 0, 30, 1_000_000:
        actual = collect_by_id(
            score_texts(
                create_documents_df(spark, eval_texts.items(), ["key", "score"]),
                model,
                local_keys,
            )
        )
        for doc_id, text in eval_texts.items():
            assert actual[doc_id] == pytest.approx(
                {"doc_id": doc_id} | reference.scores(text)
            )
    assert (
        score_texts(create_documents_df(spark, [(1, "a b")] * 2), model)
        .first()
        .n_tokens
        == 6
    )
    assert score_texts(create_documents_df(spark, []), model).isEmpty()


def test_retains_context_with_low_relative_frequency(spark):
    filler = " ".join(random.Random(1).choices("abcd", k=500_000))
    texts = ["north old harbour wall", "south old harbour gate"] * 20 + [filler]
    reference = ReferenceSuffixTree(texts, GrowthConfig())
    model = fit_suffix_tree(create_documents_df(spark, enumerate(texts)))
    eval_texts = {1: "north old harbour wall", 2: "north old harbour gate"}
    for local_keys in 0, 1_000_000:
        actual = collect_by_id(
            score_texts(
                create_documents_df(spark, eval_texts.items()), model, local_keys
            )
        )
        assert actual[1]["score"] > actual[2]["score"] + 1
        for doc_id, text in eval_texts.items():
            assert actual[doc_id] == pytest.approx(
                {"doc_id": doc_id} | reference.scores(text)
            )


def test_model_fitted_on_empty_corpus_returns_zero_scores(spark):
    scores_df = score_texts(
        create_documents_df(spark, [(1, "two words")]),
        fit_suffix_tree(create_documents_df(spark, [])),
    )
    assert tuple(scores_df.first()) == (1, 3, 0, 0.0, 0.0)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus
):
    texts = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    reference = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2],
        GrowthConfig(),
    )
    actual = collect_by_id(queries.language_model_scores(spark, corpus.folder))
    for doc_id, text in texts.items():
        metadata = {
            "doc_id": doc_id,
            "held_out": assign_fold(doc_id, 7) == 2,
            "train_tokens": reference.totals[()],
        }
        assert actual[doc_id] == pytest.approx(metadata | reference.scores(text))
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_fit_leaves_only_model_tables_in_scratch_directory(spark):
    with scratch(spark) as folder:
        model = fit_suffix_tree(
            create_documents_df(spark, enumerate(["a b c d"] * 30)),
            GrowthConfig(depth=2),
        )
        model_dirs = {
            Path(file).parent.name
            for df in (model.states, model.weights)
            for file in df.inputFiles()
        }
        assert {
            table_dir.name for table_dir in Path(urlparse(folder).path).iterdir()
        } == model_dirs


def _list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_rare_keys_are_shuffled_in_batches_without_changing_scores(spark, monkeypatch):
    def store_and_record_shuffle(df, folder=None):
        bytes_before = get_shuffle_write_bytes(spark)
        stored_df = stored(df, folder)
        shuffle_sizes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return stored_df

    rng = random.Random(1)
    vocabulary = generate_text(1, 40).split()
    shuffle_sizes = []
    texts = [" ".join(rng.choices(vocabulary, k=1000)) for _ in range(100)] * 2
    reference = ReferenceSuffixTree(texts, GrowthConfig())
    model = fit_suffix_tree(create_documents_df(spark, enumerate(texts)))
    monkeypatch.setattr(suffix_tree, "_KEYS_PER_BUCKET", model.weights.count() // 3)
    monkeypatch.setattr(suffix_tree, "stored", store_and_record_shuffle)

    eval_texts = dict(enumerate([*texts, "unseen words", "", None])) | {
        None: texts[0],
        -(2**63): texts[1],
    }
    start_bytes = get_shuffle_write_bytes(spark)
    existing_files = _list_shuffle_files(spark)
    scores_df = score_texts(
        create_documents_df(spark, eval_texts.items()), model, local_keys=30
    )
    actual = collect_by_id(scores_df)
    total_bytes = get_shuffle_write_bytes(spark) - start_bytes
    assert (
        sum(file.stat().st_size for file in _list_shuffle_files(spark) - existing_files)
        < total_bytes / 20
    )
    assert max(shuffle_sizes) < total_bytes / 2 < sum(shuffle_sizes)
    assert actual == {
        doc_id: pytest.approx({"doc_id": doc_id} | reference.scores(text))
        for doc_id, text in eval_texts.items()
    }


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in (0, 1, 9)
        for char in ("", "A", "b", "\0", "é")
    ]
    texts = [" ".join(words), "", "\t\r".join(reversed(words))]
    hashes, offsets = whitespace_word_hashes(pa.array(texts))
    tokens = [word for text in texts for word in text.encode().lower().split()]
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]


def test_candidate_phrases_are_pruned_by_state_filter():
    def count_candidates(filter_bits: int) -> list[int]:
        return [
            len(keys)
            for keys, _ in suffix_tree._candidate_phrases(
                tokens, 3, np.array([filter_bits], np.uint64)
            )
        ]

    tokens, _ = suffix_tree._tokens(pa.array(["a b c d e"]))
    assert (count_candidates(0), count_candidates(2**64 - 1)) == (
        [6, 0, 0, 0],
        [6, 6, 5, 4],
    )
