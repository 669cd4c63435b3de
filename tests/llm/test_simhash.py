"""Tests that SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import create_documents_df, generate_text, words
from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.simhash import covering_masks, fingerprint_links, simhash_components


def _compute_fingerprint(text: str | None, width: int) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(shingles))) for column in bit_columns
        ),
        2,
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _compute_expected_components(
    rows: list[tuple], width: int, radius: int
) -> list[dict]:
    fingerprints = [_compute_fingerprint(text, width) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= radius:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    member_ids = {
        node: [
            doc_id
            for doc_id, fp in doc_fingerprints
            if doc_id is not None and fp in components[node]
        ]
        for node in components
    }
    component_ids = {
        node: min(doc_ids, default=None) for node, doc_ids in member_ids.items()
    }
    return [
        {"doc_id": doc_id, "fingerprint": fp, "component_id": component_ids[fp]}
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for fixed_bits, mask_family in (0, masks), (
        masks[0],
        covering_masks(radius, masks[0]),
    ):
        for bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(bits) for mask in mask_family)


@pytest.mark.parametrize("radius, bucket_rows", [(2, 12), (3, 60)])
def test_finds_all_links_in_skewed_buckets(spark, radius, bucket_rows):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(100)}
    df = spark.createDataFrame(
        [(_to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    expected_pairs = [
        sorted([_to_signed_int64(a), _to_signed_int64(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    links = collect_rows(fingerprint_links(df, radius, bucket_rows))
    assert_same_rows(
        links, [{"lower": lower, "node": node} for lower, node in expected_pairs]
    )


def test_simhash_groups_query_matches_brute_force(spark, corpus):
    expected = _compute_expected_components(
        [(row["doc_id"], row["text"]) for row in corpus.rows("documents")], 3, 2
    )
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, corpus.folder)), expected_hex
    )


def test_edge_cases_and_edit_chains_match_brute_force(spark, hot_keys):
    chain = [" ".join(words(1, 3000)[start:]) for start in range(0, 120, 4)]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É a",
        "é a",
        "a b c",
        "a b c d",
        generate_text(2, 70_000),
        *["copy"] * 9,
        *chain,
    ]
    rows = [
        *enumerate(texts, -3),
        (5, "a b c d"),
        (5, "another text"),
        (None, "copy"),
        (None, "alone"),
    ]
    actual = collect_rows(
        simhash_components(
            create_documents_df(
                spark, rows, ["fingerprint", "mask", "root", "component_id"]
            ),
            3,
        )
    )
    assert (
        len({row["component_id"] for row in actual})
        < len({row["fingerprint"] for row in actual}) - 3
    )
    assert_same_rows(
        actual,
        [
            row | {"fingerprint": _to_signed_int64(row["fingerprint"])}
            for row in _compute_expected_components(rows, 3, 2)
        ],
    )


def test_empty_input_returns_no_components(spark):
    assert simhash_components(create_documents_df(spark, [])).isEmpty()
