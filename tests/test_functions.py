"""Tests for column expressions on fixed examples and random input. The corrupted text is synthetic."""

import json
import random
import time
from datetime import datetime
from html.entities import html5
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import collect_rows
from tickerloom.functions import filings, html, meta, text, times
from tickerloom.functions.arrays import chunk_array, running_totals
from tickerloom.functions.json import is_json, parse_json, quoted
from tickerloom.operators.events import decode_lines, event_json
from tickerloom.operators.news import parse_frame_articles


@pytest.fixture
def apply(spark):
    def run(function, values, data_type="string") -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["result"]
            for row in collect_rows(df.select(function(F.col("value")).alias("result")))
        ]

    return run


def _generate_random_strings(tokens: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            html.plain_text,
            {
                "<p>a</p><p>b</p>": "ab",
                "&amp;lt;": "&lt;",
                "a&nbsp; b < c": "a b < c",
                None: None,
            },
        ),
        (html.plain_text, {"<!-- open > x": "x", "<style>a": "a", "a <b": "a <b"}),
        (html.decode_entities, {"&#xFEFF;&#1114112;": "\ufeff\ufffd"}),
        (
            lambda value: text.clean(value, "alnum"),
            {"$1.25": "125", "café": "caf", "a ! b": "a  b", "!": ""},
        ),
        (text.has_text, {"<x>!": False, "-": True, " ": True, "": False, None: False}),
        (filings.accession_id, {"urn:a=b=0001-24-07": "00012407", "1-2": "12"}),
        (
            filings.filer_cik,
            {"4 - A (2021) (0007)": "2021", "A (x1) (١)": "No CIK found"},
        ),
        (
            filings.text_address,
            {
                "a-index.html": "a.txt",
                "a-index.htm": "a.txt",
                "a-index.htm?b": "a-index.htm?b",
            },
        ),
        (
            times.event_time,
            {
                "2024-5-29T21:43:12Z": datetime(2024, 5, 29, 21, 43, 12),
                "0000-01-01 0:0:0": None,
            },
        ),
        (quoted, {'a"\\/\n\x01é': '"a\\"\\\\/\\n\\u0001é"', None: None}),
        (
            lambda value: F.to_json(meta.flatten_meta(value)),
            {
                '{"a": {"b": 1, "e": {}}, "l": ["x"], "n": null}': '{"a_b":1,"l":"[\\"x\\"]","n":null}'
            },
        ),
    ],
)
def test_examples(apply, function, cases):
    assert dict(zip(cases, apply(function, cases))) == cases


def test_all_named_entities_are_decoded(apply):
    names = [name for name in html5 if name.endswith(";")]
    assert apply(html.decode_entities, [f"&{name}" for name in names]) == [
        html5[name] for name in names
    ]


def test_plain_text_matches_reference_on_random_markup(apply):
    tokens = "<p> </P> < > <a <! <!-- --> <script> </SCRIPT> & ; amp # x41 65 &lt; &#x85; é".split()
    fragments = _generate_random_strings([*tokens, " ", "\n", "\u2003"])
    assert apply(html.plain_text, fragments) == list(
        map(brute_force.plain_text, fragments)
    )


@pytest.mark.parametrize("preset", text.CLEANING_PRESETS)
def test_clean_matches_reference_on_random_text(apply, preset):
    texts = _generate_random_strings(
        [
            "Loading",
            "é",
            ".",
            "-",
            "--",
            " ",
            "\u00a0",
            "\n",
            "\r",
            "\t",
            "<",
            ">",
            "&nbsp;",
            "a",
        ]
    )
    assert apply(lambda value: text.clean(value, preset), texts) == [
        brute_force.clean_text(raw, preset) for raw in texts
    ]


def test_only_complete_json_values_are_valid(apply):
    texts = _generate_random_strings(
        [
            '{"a":',
            "}",
            "[",
            "]",
            ",",
            "1",
            "0",
            '"x"',
            "'x'",
            "null",
            "NaN",
            " ",
            '"\t"',
            "-",
            "/**/",
        ],
        6000,
    )
    expected = [brute_force.loads(raw) is not brute_force.INVALID for raw in texts]
    assert apply(is_json, texts) == expected
    assert apply(lambda value: parse_json(value).isNotNull(), texts) == expected


def test_malformed_utf8_replacement_matches_python(apply):
    bodies = [
        chars.encode("latin-1")
        for chars in _generate_random_strings(
            list("A\x80\xbf\xc0\xc2\xe0\xa0\xed\xf0\x90\xf4\xff")
        )
    ]
    assert apply(text.decode_utf8, bodies, "binary") == [
        body.decode(errors="replace") for body in bodies
    ]


def test_long_text_with_unclosed_markup_is_not_truncated(apply):
    n = 300_000
    assert apply(html.plain_text, ["<a" * n, "<!--" * n, "&" * n]) == [
        "<a" * n,
        "<!--" * n,
        "&" * n,
    ]
    assert apply(lambda value: text.clean(value, "loading"), ["---" * n + "end"]) == [
        "end"
    ]
    assert apply(lambda value: text.clean(value, "markup"), ["<" * n + "\tend"]) == [
        "<" * n + "end"
    ]
    assert apply(lambda value: text.clean(value, "alnum"), ["<a" * n]) == ["a" * n]


@pytest.mark.parametrize(
    "tag", ["<script>", "<script ", "<nav>", "<title>", "<p ", "<issuerTradingSymbol>"]
)
def test_unclosed_elements_take_linear_time(apply, tag):
    # Restarting the search at each tag would take ten minutes.
    page = "<style>a</style>b" + (tag + "x") * 120_000
    start_time = time.monotonic()
    visible_text = "b" + ("x" if tag.endswith(">") else tag + "x") * 120_000
    extractors = [html.page_passages, html.page_title, filings.issuer_symbol]
    (result,) = apply(
        lambda value: F.struct(*(extract(value) for extract in extractors)), [page]
    )
    assert (
        list(result.values()) == [[visible_text], None, None]
        and time.monotonic() - start_time < 30
    )


@pytest.mark.parametrize(
    "filler",
    [" " * 5000, "<style></style><nav></nav>" * 100],
    ids=["blanks", "elements"],
)
def test_html_stripping_is_independent_of_page_length(apply, filler):
    tokens = "<script> <SCRIPT </script> <style> </style <nav> </nav> <p> > a b <script\0 <!-- -->".split()
    pages = list(_generate_random_strings([*tokens, " ", "\0"], 800))
    assert apply(html.page_passages, [filler + page for page in pages]) == apply(
        html.page_passages, pages
    )


def test_flattening_handles_duplicate_keys_and_preserves_list_literals(apply):
    cases = {
        '{"a":1,"b":"x","a":2}': [("b", "string", "x"), ("a", "number", "2")],
        '{"a":"s","a":{"c":1},"k":"true"}': [
            ("a", "string", "s"),
            ("a_c", "number", "1"),
            ("k", "string", "true"),
        ],
        ' {"l": [12345678.5, 0.0001, "n 1\\"", {"s": -1E2}]}': [
            ("l", "list", '[12345678.5,0.0001,"n 1\\"",{"s":-1E2}]')
        ],
        '{"d":' * 300
        + "false"
        + "}" * 300: [("_".join("d" * 300), "boolean", "false")],
    }
    assert [
        [tuple(leaf.values()) for leaf in leaves]
        for leaves in apply(meta.meta_leaves, cases)
    ] == [*cases.values()]


def test_many_sibling_objects_are_flattened_in_near_linear_time(apply):
    start_time = time.monotonic()
    (leaves,) = apply(
        meta.meta_leaves, [json.dumps({f"k{n}": {"v": n} for n in range(20_000)})]
    )
    assert [leaf["key"] for leaf in leaves] == [
        f"k{n}_v" for n in range(20_000)
    ] and time.monotonic() - start_time < 30


def test_json_edge_cases_round_trip_regardless_of_session_config(spark, settings):
    article = r'{"id": 1, "link": "u", "cut": "a \ud83d \\ud83d 😀", "big": [1e400, 0.10000000000000000001]}'
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    frames_df = spark.createDataFrame(
        [(1, f'[{article}, {{"T": "n", "T": "m"}}]')], "frame_id long, raw_frame string"
    )
    article_row, notice_row = parse_frame_articles(frames_df).collect()
    expected = json.loads(article, parse_float=str)
    assert (
        json.loads(article_row.line, parse_float=str),
        article_row.id,
        notice_row.reject_reason,
    ) == (expected, 1, "no_article")

    lines_df = spark.createDataFrame(
        [(article,), (f'["K", {article}]',)], "raw_line string"
    )
    expected["url"] = expected.pop("link")
    events = decode_lines(lines_df).select(event_json()).collect()
    assert [json.loads(event, parse_float=str) for (event,) in events] == [expected] * 2


def test_chunk_array_and_running_totals(apply):
    arrays = [list(range(size)) for size in (1, 2, 3, 4, 5, 37)]
    assert apply(running_totals, arrays, "array<int>") == [
        list(accumulate(array)) for array in arrays
    ]
    pairs = apply(
        lambda value: chunk_array(value, 2), [[], [1, 2], [1, 2, 3]], "array<int>"
    )
    assert pairs == [None, [[1, 2]], [[1, 2], [3]]]
