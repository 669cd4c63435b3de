"""Tests that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import collect_by_id, create_documents_df, generate_text, words
from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tickerloom.llm.segments import JaccardSimilarity


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def all_links(
    shingle_sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    pairs = combinations(
        sorted(
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets.items()
            if shingle_set
        ),
        2,
    )
    similarities = {
        (a, b): Fraction(len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(threshold)
    }


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate chain- and star-shaped clusters near the similarity threshold, across size band boundaries, plus edge cases."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "one\ftwo",
        "É",
        "é",
        "a\u00a0b",
    ]
    for cluster, size in enumerate(
        [3, 6, 9, 11, 15, 22, 24, 35, 52, 55, 80, 118, 125, 180, 400] + [60] * 3
    ):
        versions = [words(cluster, size) + words(999, 40) * (size == 60)]
        for edit in range(60 if size == 80 else 14):
            version = list(rng.choice(versions[-2:] if cluster % 2 else versions[:3]))
            for _ in range(rng.randint(1, 1 + size // 50)):
                pos = rng.choice([rng.randrange(len(version) + 1), len(version)])
                version[pos : pos + rng.randint(0, 1)] = words(
                    rng.random(), rng.randint(0, 1 + edit % 3)
                )
            versions.append(version)
        texts += [" ".join(version) for version in versions]
    texts += [generate_text(7, 30_000), generate_text(7, 29_000), *texts[40:50]]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    "width, threshold, block_shingles", [(3, "0.9", 1024), (5, "0.8", 1 << 17)]
)
def test_components_match_brute_force(spark, width, threshold, block_shingles):
    texts = generate_near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for pair in all_links(shingle_sets, threshold):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = {
            doc_id: low if value == high else value
            for doc_id, value in component_ids.items()
        }
    assert 30 < len(set(component_ids.values())) < len(set(shingle_sets.values())) - 30

    docs = create_documents_df(
        spark,
        [*texts.items(), (5, texts[5]), (None, texts[6])],
        ["n_shingles", "version", "digest"],
    )
    assert_same_rows(
        collect_rows(jaccard_components(docs, width, float(threshold), block_shingles)),
        [
            {
                "doc_id": doc_id,
                "n_shingles": len(shingle_sets[doc_id]),
                "component_id": component_ids[doc_id],
            }
            for doc_id in texts
        ],
    )


@pytest.mark.parametrize("width, threshold", [(1, "0.5"), (3, "0.85")])
def test_join_finds_all_links_between_distinct_shingle_sets(spark, width, threshold):
    texts = generate_near_duplicate_texts()
    representatives = {}
    for doc_id, text in texts.items():
        representatives.setdefault(shingles(text, width) or doc_id, doc_id)
    expected = all_links(
        {doc_id: shingles(texts[doc_id], width) for doc_id in representatives.values()},
        threshold,
    )

    members, links = jaccard_join(
        create_documents_df(spark, texts.items()),
        width,
        float(threshold),
        block_shingles=4096,
    )
    assert sorted(map(tuple, links.collect())) == [
        (*pair, value) for pair, value in sorted(expected.items())
    ]
    actual = {
        doc_id: row["representative"] for doc_id, row in collect_by_id(members).items()
    }
    assert actual == {
        doc_id: representatives[shingles(text, width) or doc_id]
        for doc_id, text in texts.items()
    }


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    chain = [
        " ".join(words(1, 60)[shift : shift + 40]) for shift in (0, 0, 0, 3, 3, 6, 20)
    ]
    texts = dict(
        enumerate([*chain, generate_text(2, 9), generate_text(2, 9), None, None, ""])
    )
    links = all_links(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, "0.8"
    )
    expected = Counter(doc_id for pair in links for doc_id in pair)
    assert [expected[doc_id] for doc_id in (0, 3, 5, 6, 7, 9)] == [4, 5, 2, 0, 1, 0]
    actual = collect_by_id(
        jaccard_join(
            create_documents_df(spark, [*texts.items(), (0, texts[0])])
        ).link_counts()
    )
    assert {doc_id: row["n_links"] for doc_id, row in actual.items()} == {
        doc_id: expected[doc_id] for doc_id in texts
    }


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_compatible_set_sizes_share_band_with_enough_segments(threshold):
    similarity = JaccardSimilarity(3, float(threshold))
    min_similarity = Fraction(threshold)
    sizes = np.arange(400)
    layouts = [
        np.transpose(similarity.layout(sizes, use_adjacent_band)).tolist()
        for use_adjacent_band in (False, True)
    ]
    for small in range(1, 400):
        band, segments, required_segments = layouts[0][small]
        for large in range(small, min(int(small / min_similarity), 399) + 1):
            (other,) = [
                layout[large]
                for layout in layouts
                if layout[large][:2] == [band, segments]
            ]
            assert (
                (1 - min_similarity) / (1 + min_similarity) * (small + large)
                < min(required_segments, other[2])
                <= other[2]
                <= segments
            )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (1, text + " more"),
        (1, text + " more"),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
    ]
    rows += [(7, generate_text(3, 50)), (7, generate_text(4, 50))]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, ["row", "version"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "version"]
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        5,
        6,
        7,
    ]


def test_near_duplicate_groups_query_matches_sql(spark, corpus):
    actual = collect_rows(queries.near_duplicate_groups(spark, corpus.folder))
    assert_same_rows(actual, corpus.sql(queries_sql.NEAR_DUPLICATE_GROUPS))


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(create_documents_df(spark, [])).isEmpty()
