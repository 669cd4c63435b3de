"""Tests that lines, paragraphs and passages are deduplicated, keeping the first occurrence."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, create_documents_df, generate_text, words
from tickerloom.llm import queries
from tickerloom.llm.repeats import RepeatConfig, remove_repeats


def normal(text: str) -> tuple:
    return tuple(re.findall(r"[^\W_]+", text.lower()))


def get_ngrams(text: str, width: int) -> list[tuple]:
    tokens = normal(text)
    return [tokens[i : i + width] for i in range(len(tokens) - width + 1)]


def remove_text_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def classify_lines(
    texts: list[str], config: RepeatConfig
) -> list[list[tuple[str, str]]]:
    """Scan the texts in order, labelling each line "new", "cut" (duplicate to remove) or "chance" (coincidental repeat)."""
    lines_by_doc = [re.findall(r"[^\n]*\n?", text) for text in texts]
    seen = set()
    classified = []
    doc_freq = Counter(
        tokens for lines in lines_by_doc for tokens in set(map(normal, lines))
    )
    for lines in lines_by_doc:
        content_lines = [
            (line_idx, normal(line))
            for line_idx, line in enumerate(lines)
            if normal(line)
        ]
        repeats = {}
        for i, (line_idx, tokens) in enumerate(content_lines):
            repeats |= {i: (line_idx, tokens)} if tokens in seen else {}
            seen.add(tokens)
        labels = ["new"] * len(lines)
        for i, (line_idx, tokens) in repeats.items():
            is_significant = (
                len(tokens) >= config.least_words
                or doc_freq[tokens] >= config.many_documents
                or len(content_lines) == 1
            )
            labels[line_idx] = (
                "cut" if is_significant or {i - 1, i + 1} & repeats.keys() else "chance"
            )
        classified.append(list(zip(lines, labels)))
    return classified


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(1)
    lines = [
        *["", "Ok."] * 9,
        *(generate_text(seed, 2 + seed % 3) for seed in range(250)),
    ]
    formatters = [
        str,
        str.upper,
        lambda line: f"😀 {line}!\r",
        lambda line: line.replace(" ", ",  "),
    ]
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(lines, k=doc_id % 9)
        )
        for doc_id in range(99)
    ]
    config = RepeatConfig(least_words=4)
    actual = collect_by_id(
        remove_repeats(create_documents_df(spark, enumerate(texts)), config)
    )
    classified = classify_lines(texts, config)
    for doc_id, text in enumerate(texts):
        expected = "".join(line for line, label in classified[doc_id] if label != "cut")
        assert (
            actual[doc_id]["text"]
            == expected
            == remove_text_spans(text, actual[doc_id]["removed"])
        )
    assert {label for doc_lines in classified for _, label in doc_lines} == {
        "new",
        "cut",
        "chance",
    }


def test_detects_duplicate_passage_at_any_offset(spark):
    texts = {}
    for doc_id in range(0, 200, 2):
        passage = words(doc_id, 50)
        texts[doc_id] = " ".join(
            words(doc_id + 1000, doc_id) + passage + words(doc_id + 2000, 9)
        )
        texts[doc_id + 1] = (
            generate_text(doc_id + 3000, 7)
            + " "
            + "\n".join(passage).upper()
            + " "
            + generate_text(doc_id + 4000, 30)
        )
    texts[999] = "la " * 100_000
    texts[1000] = (
        f"{generate_text(5000, 20)} {generate_text(0, 49)} {generate_text(5001, 20)}"
    )
    actual = collect_by_id(remove_repeats(create_documents_df(spark, texts.items())))
    for doc_id in range(0, 200, 2):
        assert actual[doc_id]["text"] == texts[doc_id]
        assert actual[doc_id + 1]["text"] == generate_text(
            doc_id + 3000, 7
        ) + "  " + generate_text(doc_id + 4000, 30)
    assert (
        len(actual[999]["text"].split()) == 50 and actual[1000]["text"] == texts[1000]
    )


@pytest.mark.parametrize("width", [9, 50])
def test_passage_deduplication_matches_brute_force(spark, width):
    rng = random.Random(width)
    source = words(1, 40 * width)

    def sample_fragment() -> list[str]:
        offset = rng.randrange(len(source))
        length = rng.randint(1, 3 * width)
        return source[offset : offset + length] * rng.choice([1, 1, 3]) + words(
            rng.random(), rng.randint(0, 3)
        )

    separators = [" ", " 😀 ", ",\n"]
    texts = [
        rng.choice(separators).join(
            word for _ in range(doc_id % 5) for word in sample_fragment()
        )
        for doc_id in range(60)
    ]
    texts[30] = generate_text(2, 60_000) + " " + " ".join(source[:width])
    config = RepeatConfig(least_words=None, passage_words=width)
    actual = collect_by_id(
        remove_repeats(create_documents_df(spark, enumerate(texts)).coalesce(1), config)
    )
    first_seen = {}
    for doc_id, text in enumerate(texts):
        word_spans = [word.span() for word in re.finditer(r"[^\W_]+", text)]
        spans = []
        for i, ngram in enumerate(get_ngrams(text, width)):
            if (doc_id, i - width) >= first_seen.setdefault(ngram, (doc_id, i)):
                start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= word_spans[i][0]
                    else word_spans[i][0]
                )
                spans.append({"start": start, "end": word_spans[i + width - 1][1]})
        assert actual[doc_id]["removed"] == spans
    assert sum(bool(row["removed"]) for row in actual.values()) > 20


def test_deduplicates_paragraphs_in_rank_order(spark):
    shared = "one two\nthree four"
    rows = [
        (1, f"{shared}\n \nown", None),
        (2, f"mine\n\n{shared}", 7),
        (3, shared.replace("\n", " "), 7),
    ]
    docs = spark.createDataFrame(
        [*rows, (4, f"{shared}\nfive", 9)], "doc_id long, text string, rank int"
    )
    actual = collect_by_id(
        remove_repeats(
            docs,
            RepeatConfig(paragraphs=True, least_words=2, passage_words=None),
            F.col("rank"),
        )
    )
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        "own",
        f"mine\n\n{shared}",
        "",
        f"{shared}\nfive",
    ]


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    line = generate_text(1, 30)
    other_line = generate_text(2, 30)
    rows = [
        (1, line),
        (1, line),
        (2, line),
        (2, line),
        (2, other_line),
        (3, None),
        (4, ""),
        (None, line),
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows, ["removed", "row", "spans", "version"])
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "removed",
        "row",
        "spans",
        "version",
    ]
    expected = [(1, line), (1, line), (2, ""), (2, ""), *rows[4:]]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_query_removes_all_repeats_and_preserves_unique_documents(spark, corpus):
    actual = collect_by_id(queries.deduplicated_texts(spark, corpus.folder))
    seen = set()
    docs = corpus.rows("documents")
    for doc, lines in zip(
        docs, classify_lines([doc["text"] for doc in docs], RepeatConfig())
    ):
        row, passages, end = actual[doc["doc_id"]], get_ngrams(doc["text"], 50), 0
        assert row["text"] == remove_text_spans(doc["text"], row["removed"])
        assert row["removed_chars"] == len(doc["text"]) - len(row["text"])
        assert seen.isdisjoint(passages) or row["removed"] and row["n_passages"]
        assert not row["n_passages"] or len(set(passages) - seen) < len(passages)
        is_unique = len(set(passages) - seen) == len(passages) and all(
            label != "cut" for _, label in lines
        )
        assert not (is_unique and row["removed"])
        assert remove_text_spans(doc["text"], row["short_repeats"]) == "".join(
            line for line, label in lines if label != "chance"
        )
        for line, label in lines:
            start, end = end, end + len(line)
            assert label != "cut" or any(
                span["start"] <= start and end <= span["end"] for span in row["removed"]
            )
        seen.update(passages)


def test_short_repeats_are_removed_if_significant_and_reported_otherwise(spark):
    line = generate_text(1, 20)
    texts = {
        1: f"Read more\n{line}\nOk.",
        2: f"READ MORE!\n{line}\nown\nok",
        3: "ok",
        4: None,
        5: "Ok\n\nRead more",
    }
    actual = collect_by_id(
        remove_repeats(
            create_documents_df(spark, texts.items(), ["short"]),
            RepeatConfig(report=True),
        )
    )
    assert [actual[doc_id]["text"] for doc_id in texts] == [
        texts[1],
        "own\nok",
        "",
        None,
        "\n",
    ]
    reported = [
        [
            texts[doc_id][span["start"] : span["end"]]
            for span in actual[doc_id]["short_repeats"]
        ]
        for doc_id in texts
    ]
    assert reported == [[], ["ok"], [], [], []]
