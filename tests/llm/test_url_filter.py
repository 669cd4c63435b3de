"""Tests for URL filtering by site rules and weighted vocabulary. All URLs are synthetic."""

import random
import re
from itertools import product

import pytest

from tests.llm.support import collect_by_id
from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.url_filter import SiteRule, Vocabulary, classify_urls

RULES_SCHEMA = "verdict string, host string, path string"
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
    ("https://casino.example.org?a=/es/", "casino.example.org", "", None, "block"),
    (
        "a://É.example.com:80/de/b://c\n",
        "É.example.com:80",
        "/de/b://c\n",
        None,
        "allow",
    ),
    (
        "http://essex.example/specialist/alphabets",
        "essex.example",
        "/specialist/alphabets",
        None,
        "allow",
    ),
    ("http://a.example/%50orn4u", "a.example", "/%50orn4u", None, "block"),
    ("http://freebets.example/", "freebets.example", "/", None, "block"),
    ("http://bets.example/bets/bets", "bets.example", "/bets/bets", None, "allow"),
    ("http://a.example/free-track", "a.example", "/free-track", None, "allow"),
    (
        "http://a.example/" + "a" * 200_000 + "?cheap=pills",
        "a.example",
        "/" + "a" * 200_000,
        None,
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_site_rules_take_precedence_over_vocabulary(spark):
    pages_df = spark.createDataFrame(
        [(case[0], 1, 2) for case in CASES], "url string, host int, verdict int"
    )
    classified_df = classify_urls(pages_df, queries.SITE_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in classified_df.collect()] == CASES
    assert classify_urls(pages_df.limit(0)).isEmpty()
    assert {
        row.verdict
        for row in classify_urls(pages_df, vocabulary=Vocabulary([], {})).collect()
    } == {"allow"}
    with pytest.raises(ValueError):
        classify_urls(pages_df, [SiteRule("deny", "org")])


def test_rules_dataframe_and_rules_list_give_same_results(spark):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product(["a", "Ba", "É"], repeat=count)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/😀", "/😀/y"]
    rules = [
        SiteRule(*map(rng.choice, (["allow", "block"], hosts[:20], paths)))
        for _ in range(40)
    ]
    rules += [
        SiteRule("allow", "a.a", "/x"),
        SiteRule("block", "A.a", "/x"),
        SiteRule("allow", "a", "/x/y"),
    ]
    rules += rules[:3]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)] + [
        case[0] for case in CASES
    ]
    pages_df = spark.createDataFrame(
        [(url, 1, 2, 3) for url in urls], "url string, rule int, row int, domain int"
    )
    rules_df = spark.createDataFrame(
        [rule._replace(path=rule.path or None) for rule in rules], RULES_SCHEMA
    )

    actual_df = classify_urls(pages_df, rules_df)
    expected_df = classify_urls(pages_df, rules)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual := collect_rows(actual_df), collect_rows(expected_df))
    decisions = {row["url"]: (row["rule"], row["verdict"]) for row in actual}
    assert (
        decisions["http://a.a/x"] == ("a.a/x", "block")
        and len(set(decisions.values())) > 20
    )


def test_accepts_empty_rules_dataframe_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([("http://a.example/",)], "url string")
    assert [
        (row.rule, row.verdict)
        for row in classify_urls(
            pages_df, spark.createDataFrame([], RULES_SCHEMA)
        ).collect()
    ] == [(None, "allow")]
    with pytest.raises(ValueError, match="3 lack"):
        classify_urls(
            pages_df,
            spark.createDataFrame(
                [("deny", "a", ""), (None, "a", ""), ("block", None, "")], RULES_SCHEMA
            ),
        )


def test_terms_match_only_in_complete_word_segmentations():
    vocabulary = Vocabulary([], dict.fromkeys(["ab", "abc", "cd", "d", "bc"], 1.0))
    assert vocabulary.terms("abcd") == {"ab", "cd", "abc", "d"}
    assert vocabulary.terms("abcde zab 1bc") == {"bc"}


def test_url_query_applies_longest_matching_rule(spark, corpus):
    actual = collect_by_id(queries.url_verdicts(spark, corpus.folder), "page_id")
    for page in corpus.rows("pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        row, host_rules = actual[page["page_id"]], [
            r for r in queries.SITE_RULES if f".{host}".endswith(f".{r.host}")
        ]
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if path.startswith(rule.path)
        }
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        if matching_rules or "-" not in host:
            assert row["verdict"] == matching_rules.get(row["rule"], "allow")
    assert any(row["verdict"] == "block" and not row["rule"] for row in actual.values())


def test_verdicts_match_brute_force_segmentation_on_random_urls(spark):
    strict_terms = ["abba"]
    soft_weights = {"a": 0.5, "ab": 1.0, "bab": 1.0, "cc": 0.5}

    def get_segmentations(word: str) -> list[list[str]]:
        prefixes = [
            term for term in [*strict_terms, *soft_weights] if word.startswith(term)
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in get_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    def build_expected_row(url: str) -> dict:
        words = re.findall("[a-zé]+", url.replace("%62", "b").lower())
        terms = {
            term
            for word in words
            for segmentation in get_segmentations(word)
            for term in segmentation
        }
        strict_matches = sorted(terms & {*strict_terms})
        soft_matches = sorted(terms - {*strict_terms})
        is_blocked = (
            strict_matches
            or len(soft_matches) >= 2
            and sum(map(soft_weights.get, soft_matches)) >= 1.5
        )
        return {
            "url": url,
            "strict_terms": strict_matches,
            "soft_terms": soft_matches,
            "verdict": "block" if is_blocked else "allow",
        }

    rng = random.Random(2)
    urls = [
        "".join(rng.choices([*"aaabbBcé/.-1", "%62"], k=i % 25)) for i in range(3000)
    ] + ["cc-" * 50_000]
    actual_df = classify_urls(
        spark.createDataFrame(zip(urls), "url string"),
        vocabulary=Vocabulary(strict_terms, soft_weights),
    )
    assert_same_rows(
        collect_rows(actual_df.select(*build_expected_row(""))),
        map(build_expected_row, urls),
    )
    assert 100 < actual_df.filter("verdict = 'block'").count() < 2000
