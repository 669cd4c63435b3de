"""Tests that the DFA secret scanner finds the same matches as regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, create_documents_df
from tickerloom.llm import queries
from tickerloom.llm.automata import compile_patterns
from tickerloom.llm.secret_scan import (
    RULES,
    SecretScanner,
    SecretRule,
    find_secrets,
    mask_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"token TOKEN passwd PassWord api_key apikey secret ſecret to\u212aen = : \" ' é 😀 AKIA ABCD1234 @ . _ x".split(),
    *[
        " ",
        "\n",
        "0123abcd",
        "deadbeef" * 2,
        "eyJ",
        ".eyJ",
        "ghp_",
        "Z" * 18,
        "://user:",
        "xoxb-",
        "sk_live_",
        "AIza",
    ],
    *[
        "Authorization: Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----\n",
        "token=",
        "eyJabcdefghijkl.eyJabcdefghijkl.abc",
    ],
]


def test_scanner_matches_regex_for_every_rule():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 400))) for _ in range(1500)
    ]
    texts += [
        "token=token = abcdefgh",
        "a" * 300_000,
        "é" * 999 + "token" + " " * 5000 + "=" * 5000,
        "AKIA" * 3000,
    ]
    matched_kinds = set()
    for text, actual in zip(
        texts, SecretScanner(RULES).scan(pa.array(texts)), strict=True
    ):
        expected = [
            (rule.kind, match.start(), match.start("value"), match.end())
            for rule in RULES
            for match in re.finditer(
                f"(?a)(?:{rule.context})(?P<value>{rule.value})", text
            )
            if len(match["value"]) >= rule.shortest
        ]
        assert actual == sorted(expected, key=lambda secret: secret[1])
        matched_kinds |= {secret.kind for secret in actual}
    assert matched_kinds == {rule.kind for rule in RULES}


def test_dfa_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).moves) == 5
    assert len(compile_patterns(["ab|cb|a(b)"]).moves) == 4


def test_dfa_states_are_correct_when_parallel_chunks_never_converge():
    automaton = compile_patterns(["(aaa)*"])
    data = b"a" * 5000
    assert (
        automaton.complete[automaton.run(data), 0] == (np.arange(1, 5001) % 3 == 0)
    ).all()


@pytest.mark.parametrize("value", [r"\bkey", "(?=a)a", r"(a)\1", "a*", "a+?"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", value)])


def test_masks_only_secret_values(spark):
    text_with_secrets = f'é token = "{"ab" * 20}" and AKIA{"Q" * 16}.'
    docs = create_documents_df(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (2, None),
            (3, ""),
            (None, "token: short"),
        ],
        ["secrets"],
    )
    masked = 'é token = "[SECRET]" and [SECRET].'
    assert [row.text for row in mask_secrets(docs).collect()] == [
        masked,
        masked,
        None,
        "",
        "token: short",
    ]
    assert [len(row.secrets) for row in find_secrets(docs).collect()] == [3, 3, 0, 0, 0]
    assert not any(row.secrets for row in find_secrets(mask_secrets(docs)).collect())
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql("SELECT concat(string(X'FF'), 'token=abcdef') AS text")
    assert [tuple(secret) for secret in find_secrets(docs).first().secrets] == [
        ("assign", 1, 7, 13)
    ]


def test_secret_report_lists_base_rule_matches(spark, corpus):
    actual = collect_by_id(queries.secret_report(spark, corpus.folder))
    assert any(row["n_hex"] for row in actual.values())
    for doc in corpus.rows("documents"):
        matches = {
            kind: [
                match.span()
                for match in re.finditer(pattern, doc["text"])
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in BASE_RULES.items()
        }
        spans = sorted(
            (
                (kind, *span)
                for kind, rule_spans in matches.items()
                for span in rule_spans
            ),
            key=lambda span: span[1],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digests = {
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }
        counts = {f"n_{kind}": len(rule_spans) for kind, rule_spans in matches.items()}
        assert actual[doc["doc_id"]] == {"doc_id": doc["doc_id"]} | counts | digests
