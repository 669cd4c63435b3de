"""Small input tables with edge cases, nulls, duplicates and one skewed key that accounts for a third of the rows.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import math
import random
import struct
from datetime import datetime, timedelta, timezone

import numpy as np

from tickerloom.schemas import DIMENSIONS

START_TIME = datetime(2024, 5, 29, 0, 59, tzinfo=timezone.utc)
ARCHIVE_URL = "https://filings.example/Archives/registry/data/"
LIVE_BLOG_ID = 1
SHARE_CLASS_TAG = "<CLASS-CONTRACT-TICKER-SYMBOL>"

BODIES = [
    "<p>Acme rose.</p><p>Bolt fell.</p>",
    "".join(f"<p>Acme point {n}</P>\n" for n in range(5)),
    "".join(f"<p>Acme point {n}</p>" for n in range(11)),
    "<p>A &amp;lt; B &#39;x&#x2026;&#128200; &apos;&bogus; &amp &#0;&#150;&#xD800;&#99999999999;</p>tail",
    "<!-- </p> hidden --><SCRIPT>if (a<b) '</p>'</script ><style>p{}</style>P/E < 9 and\u00a0\u2003more",
    "<script>never closed<p>Cogé 表示</p><a href='x",
    "<p> </p><p>&nbsp;</p><img src=x>",
    "<p>!!!</p>",
    "",
    None,
]
HEADLINES = ["Acme &amp; Co <b>up</b>", "ACME UP", 'Bolt\'s "deal"\n', "", None]
SYMBOLS = [
    ["ACME"],
    ["ACME", "BOLT", "ACME"],
    ["BOLT"],
    [None, "ACME"],
    ["", "acme", " ACME"],
    ["*", 'Q"\\é\n'],
    [],
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2024-5-29T1:0:7Z",
    "2024-05-29 01:00:19",
    "2024-05-29T01:00:00::Z",
    "1969-12-31T23:59:58Z",
    "2024-05-29T01:00:00.5Z",
    "2024-05-29T01:00:00+02:00",
    "2024-02-30T01:00:00Z",
    "2024-05-29T01:00:60Z",
    " 2024-05-29T01:00:00Z",
    "2024-05-29T01:00:00Z\n",
    "2024-05-29",
    "1716944400",
    "",
    None,
]
EDGE_CASE_LINES = [
    "",
    "  ",
    "{cut",
    '""',
    "42",
    "null",
    "[]",
    '["K", "x"]',
    '{"url": "a"} x',
    '{"url": "a"}]',
    '{"x": 1}',
]
TEXTS = [
    "Sales  were\t$1.25 in café\nterms.&nbsp;<b>Up</b>",
    f"{SHARE_CLASS_TAG}FNDBX\n{SHARE_CLASS_TAG}FNDAX\u00a0more {SHARE_CLASS_TAG} none",
    f"{SHARE_CLASS_TAG}!!",
    "LOADING . . Loading...  downloading éloading -- - rule",
    "-" * 60_001,
    "<x>!",
    "<open\n> a < b",
    "-",
    " ",
    "\n\t",
    "",
    None,
]
METADATA_SAMPLES = [
    '{"page_number": 2, "orig_elements": "x", "title": null, "symbol": "OWN", "Title": "T", "ok": true}',
    '{"a": {"b": 1, "e": {}}, "a_b": "later", "l": ["x y", {"z": 1, "a": [2.5]}], "s": "{\\"k\\": 1}"}',
    '{"a_b": "earlier", "a": {"b": {"c": null}, "b_c": 1e3}, "page_number": "3", "model": "own", "source_url": 1}',
    '{"d":' * 14 + '"deep"' + "}" * 14,
    '{"cut": ',
    "[1]",
    "{}",
    "",
    None,
]


def _make_timestamp(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def _make_iso_timestamp(seconds: int) -> str:
    return _make_timestamp(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def _make_article(rng: random.Random, seconds: int) -> dict:
    article_id = (
        LIVE_BLOG_ID
        if rng.random() < 0.4
        else rng.choice([2, 3, 4, 5, 6, 7, 8, -9, None])
    )
    seconds -= rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 60, 61, 200])
    return {
        "id": article_id,
        "headline": rng.choice(HEADLINES),
        "summary": rng.choice(HEADLINES),
        "content": rng.choice(BODIES),
        "url": rng.choice([f"https://Wire.example/{article_id}"] * 9 + [None]),
        "symbols": rng.choice(SYMBOLS),
        "created_at": (
            _make_iso_timestamp(0)
            if rng.random() < 0.95
            else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
        "updated_at": (
            _make_iso_timestamp(seconds)
            if rng.random() < 0.9
            else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
    }


def _make_news_versions(rng: random.Random) -> list[dict]:
    arrivals = [(2 * n + 0.25, _make_article(rng, 2 * n)) for n in range(150)]
    arrivals += [(301, article) for _, article in arrivals[-3:]]
    base_article = {
        "headline": "Acme",
        "content": "<p>Acme</p>",
        "symbols": ["ACME"],
        "created_at": _make_iso_timestamp(0),
    }
    arrivals += [
        (302, base_article | {"id": 10, "updated_at": timestamp})
        for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    # Cover gaps of exactly 60 and 61 seconds, a late version that merges two sessions, and one-hour boundaries.
    arrivals += [
        (400, base_article | {"id": 11, "updated_at": _make_iso_timestamp(seconds)})
        for seconds in (0, 60, 121, 241, 181)
    ]
    arrivals += [
        (seconds, base_article | {"id": 12, "updated_at": _make_iso_timestamp(0)})
        for seconds in (3599.9, 3600, 3600, 7200, 10800)
    ]
    arrivals += [
        (90_000, base_article | {"id": 13, "updated_at": _make_iso_timestamp(90_002)})
    ]
    arrivals += [
        (
            90_001,
            base_article
            | {"id": 14, "updated_at": _make_iso_timestamp(0), "symbols": []},
        )
    ]
    return [
        {"seq": 7 * n - 20, "received_at": _make_timestamp(seconds)} | article
        for n, (seconds, article) in enumerate(arrivals)
    ]


def _make_news_frames(rng: random.Random) -> list[dict]:
    frames = [
        json.dumps([_make_article(rng, n) for _ in range(rng.choice([1, 1, 4]))])
        for n in range(12)
    ]
    edge_case_messages = [
        {"msg": "ok"},
        None,
        7,
        "ping",
        {"id": "5"},
        {"id": 1.5},
        {"id": 6, "extra": {"a": [1.25, None]}},
    ]
    frames += [
        json.dumps(edge_case_messages),
        frames[0],
        "[]",
        '{"id": 1}',
        '[{"id": 1',
        '[{"id": 1}] x',
        "null",
        "",
    ]
    return [
        {"frame_id": 3 * n, "received_at": _make_timestamp(n), "raw_frame": frame}
        for n, frame in enumerate(frames)
    ]


def _make_lines(timed_lines: list[tuple[float, str]]) -> list[dict]:
    file_names = ["b.jsonl", "a day+1 100%.jsonl", "B.jsonl", "_é=x.jsonl", "c.jsonl"]
    return [
        {
            "line_id": 5 * n - 7,
            "file_name": file_names[n % 5],
            "written_at": _make_timestamp(seconds),
            "raw_line": line,
        }
        for n, (seconds, line) in enumerate(timed_lines)
    ]


def _make_news_lines(rng: random.Random) -> list[dict]:
    lines = [
        *EDGE_CASE_LINES,
        '{"id": 2,\r\n "url": "https://Wire.example/2", "URL": 1}',
    ]
    for n in range(110):
        article = _make_article(rng, 2 * n)
        renamed = {
            "link" if name == "url" else name: value for name, value in article.items()
        }
        variants = [
            ["K", article],
            [None, renamed],
            [1, article],
            ["K", article, 3],
            renamed,
            article | {"link": None},
        ]
        variants += [
            article | {"id": "02"},
            article
            | {"id": "2", "cik": None, "link": f"{ARCHIVE_URL}1/1/1-index.html"},
        ]
        lines.append(
            json.dumps(article if rng.random() < 0.7 else rng.choice(variants))
        )
    return _make_lines(list(enumerate(lines)))


def _make_filing_link(filing_no: int) -> str:
    return f"{ARCHIVE_URL}{filing_no}/{filing_no}/{filing_no}{'.pdf' if filing_no > 8 else '-index.htm'}"


def _make_filing_lines(rng: random.Random) -> list[dict]:
    def make_line(ticker: str | None, filing_no: int, **overrides) -> str:
        filing = {
            "id": f"00{filing_no}",
            "title": f"T{rng.random()}",
            "link": _make_filing_link(filing_no),
        }
        return json.dumps(
            [
                ticker,
                filing | {"cik": f"0{filing_no % 3}", "form_type": "N-CSR"} | overrides,
            ]
        )

    override_choices = [{}] * 5 + [
        {"symbol": "EVT"},
        {"symbol": None},
        {"link": None},
        {"id": None},
        {"cik": None},
    ]
    tickers = ["ACME", "BOLT", "no_ticker", "no_ticker", "", None]
    timed_lines = [(0, line) for line in EDGE_CASE_LINES]
    filing_numbers = [1] * 5 + [*range(13)]
    timed_lines += [
        (
            5 * n,
            make_line(
                rng.choice(tickers),
                rng.choice(filing_numbers),
                **rng.choice(override_choices),
            ),
        )
        for n in range(70)
    ]
    timed_lines += [(400, make_line("ACME", 1, link=_make_filing_link(1) + "l"))]
    timed_lines += [(400, json.dumps({"id": "1", "url": _make_filing_link(2)}))]
    # Add duplicates after gaps of exactly one hour and of one hour plus a microsecond.
    timed_lines += [
        (seconds, make_line("ACME", 20)) for seconds in (3600, 7200, 10800.000001)
    ] + [(10801, make_line("ACME", 21))]
    return _make_lines(timed_lines)


def _make_feed_entry(
    filing_no: int, cik: str, form_type: str, link: str | None = None
) -> str:
    return (
        f"<entry><title type='text'> {form_type} - A &amp; B (Old) ({cik}) (Filer)</title>"
        f"<link type='application/zip' href='z'/><link type='text/html' href='{link or _make_filing_link(filing_no)}'/>"
        f"<link type='text/html' href='second'/><category term='{form_type}'/><category term='other'/>"
        f"<id>urn:a=b:accession=00-{filing_no}</id></entry>"
    )


def _make_filing_polls(rng: random.Random) -> list[dict]:
    entries = [
        _make_feed_entry(filing_no, f"00{50 + filing_no}", rng.choice("345"))
        for filing_no in range(9)
    ]
    entries += [
        _make_feed_entry(20, "0001", "4"),
        _make_feed_entry(21, "3000000000", "8-K", _make_filing_link(1)),
        _make_feed_entry(22, "02", "4/A"),
    ]
    entries += [
        _make_feed_entry(23, "x", "4"),
        _make_feed_entry(24, "77", "4", "https://filings.example/view/24"),
    ]
    entries += [_make_feed_entry(25, "9" * 25, "8-K")]
    entries += [
        "<entry><title>No id</title></entry>",
        _make_feed_entry(26, "1", ""),
        _make_feed_entry(26, "1", "8-K"),
        "<entry/>",
    ]
    # Add filings that connect filers into a long chain and into a star with many filers.
    entries += [
        _make_feed_entry(100 + n, str(200 + 7 * (n + offset) % 23), "8-K")
        for n in range(20)
        for offset in (0, 1)
    ]
    entries += [_make_feed_entry(150, str(300 + n), "8-K") for n in range(25)] + [
        _make_feed_entry(1, "0001", "4")
    ]
    bodies = [
        f"<feed xmlns='urn:x'><id>f</id>{''.join(entries[n : n + 14])}</feed>"
        for n in range(0, len(entries), 4)
    ]
    prefixed_entry = (
        _make_feed_entry(30, "1", "8-K").replace("<", "<a:").replace("<a:/", "</a:")
    )
    edge_case_bodies = [
        f"<a:feed xmlns:a='urn:x'>{prefixed_entry}</a:feed>",
        f"<feed><x>{entries[0]}</x></feed>",
        "<feed/>",
        "",
        "a & b",
    ]
    edge_case_bodies += [
        f"<feed>{_make_feed_entry(31, '1', '8-K')}",
        f"<feed>{_make_feed_entry(32, '1', '8-K')}</feed>x",
    ]
    responses = [(200, body) for body in bodies]
    for response in [(200, body) for body in edge_case_bodies] + [
        (200, None),
        (None, None),
        (503, bodies[-1]),
    ] * 4:
        responses.insert(rng.randrange(len(responses) + 1), response)
    return [
        {
            "poll_id": 2 * n,
            "feed_url": rng.choice("aab"),
            "polled_at": _make_timestamp(10 * n),
            "status": status,
            "body": body,
        }
        for n, (status, body) in enumerate(responses)
    ]


def _make_filing_elements(rng: random.Random) -> list[dict]:
    texts_by_filing = {
        9: TEXTS * 2,
        10: TEXTS[2:],
        11: TEXTS[5:6],
        12: TEXTS[7:],
        30: TEXTS[:1],
    }
    rows = [
        {
            "source_url": _make_filing_link(filing_no),
            "element_index": index,
            "text": text,
            "meta": METADATA_SAMPLES[index % len(METADATA_SAMPLES)],
        }
        for filing_no in texts_by_filing
        for index, text in enumerate(texts_by_filing[filing_no])
    ]
    return rows + rng.sample(rows, 8)


def _make_web_responses() -> list[dict]:
    def make_page(body: str) -> bytes:
        head = "<!-- <title>no</title> --><HEAD><title>A &amp;\n B</title><script>'</head>'</script></head>"
        boilerplate = "<header>Top<nav><li>Menu</li></nav></header><div>Loading...</div><pre>a<BR/>b --- c</pre>"
        return f"{head}{boilerplate}{body}<footer>(c)</footer>".encode()

    def make_issuer_tag(symbol: str) -> bytes:
        return f"<issuerTradingSymbol>{symbol}</issuerTradingSymbol>".encode()

    ok = (200, 5)
    slow = (200, 10_001)
    no_response = (None, 0, None)
    fund_body = f"One $1<PAGE>{SHARE_CLASS_TAG}BBB<PAGE>\f<x>\f{SHARE_CLASS_TAG}AAA {SHARE_CLASS_TAG}BBB<page>".encode()
    fund_body += b" \xff\xe2\x82"
    html_attempts = [
        [(*ok, make_page("".join(f"<p>Acme item {n}" for n in range(401))))],
        [
            no_response,
            (429, 1, b"no"),
            (200, 10_000, make_page(BODIES[3])),
            (*ok, b"changed"),
        ],
        [no_response, no_response, (*slow, b"late"), (*ok, b"fourth")],
        [(*ok, b"")],
        [(*ok, None), (*ok, b"<title></title>Bolt \xc3( fell")],
        [(403, 1, b"no")],
        [(*ok, BODIES[4].encode())],
    ]
    text_attempts = [
        [(*ok, make_issuer_tag("") + make_issuer_tag("TWO"))],
        [(*slow, make_issuer_tag(" abc\n") + fund_body)],
        [(*ok, fund_body)],
        [no_response, (*ok, make_issuer_tag("LATE"))],
        [(404, 1, make_issuer_tag("GONE"))],
        [(*ok, None)],
        [(*ok, b"")],
        [(*ok, b"<x>!\f\n")],
    ]
    endpoints = [
        (f"https://Wire.example/{n}", "text/html; charset=utf-8", attempts)
        for n, attempts in enumerate(html_attempts, 1)
    ]
    endpoints += [
        (f"{ARCHIVE_URL}{n}/{n}/{n}.txt", "text/plain", attempts)
        for n, attempts in enumerate(text_attempts)
    ]
    endpoints += [
        ("no scheme", None, [(*ok, b"x")] * 12),
        ("http://É.example?a://b", "text/html", [(*ok, b"<p>x")]),
    ]
    rows = [
        (url, content_type, *attempt)
        for url, content_type, attempts in endpoints
        for attempt in attempts
    ]
    columns = ("url", "content_type", "status", "elapsed_ms", "body")
    return [
        {"response_id": n, "requested_at": _make_timestamp(4000 * n)}
        | dict(zip(columns, row))
        for n, row in enumerate(rows)
    ]


def _make_file_responses() -> list[dict]:
    def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + chunk_type + data + b"\xaeB`\x82"

    pdf_lines = [
        b"/MediaBox [0 0 612 792]",
        b"BT 72 700 Td (Caf\xe9 \\(A\\\\B\\)) Tj ET",
        b"BT 72 680 Td ( ) Tj ET",
    ]
    pdf_lines += [
        b"/MediaBox [0 0 9 9]",
        b"/MediaBox [0 0 595 842]",
        b"BT 1 2 Td (Third) Tj ET",
    ]
    pdf = b"\n".join([b"%PDF-1.4", *pdf_lines, b"%%EOF\n"])
    chunks = [
        (b"IHDR", struct.pack(">II", 264, 96)),
        (b"IDAT", make_png_chunk(b"tEXt", b"only\0pixels")),
    ]
    chunks += [(b"tEXt", b"Comment\0Signed"), (b"IEND", b"")]
    png = b"\x89PNG\r\n\x1a\n" + b"".join(make_png_chunk(*chunk) for chunk in chunks)
    rows = [
        ("f/busy", None, 503, b"busy"),
        ("f/busy", None, 200, pdf),
        ("f/report.txt", "text/plain", 200, pdf),
        ("f/cut.txt", None, 200, pdf[:8]),
        ("f/sheet.pdf", "application/pdf", 200, png),
        ("f/cut.pdf", "application/pdf", 200, pdf[:60]),
        ("f/photo.JPG", None, 200, b"\xff\xd8\xff"),
        ("f/blank.pdf", "application/pdf", 200, b"%PDF-1.4\n%%EOF"),
        ("f/login.pdf", "text/html", 200, b"<html>"),
        ("f/gone.png", "image/png", 404, png),
    ]
    columns = ("url", "content_type", "status", "body")
    return [
        dict(zip(columns, row), response_id=n, requested_at=START_TIME, elapsed_ms=1)
        for n, row in enumerate(rows)
    ]


def _make_vectors(seed: int, count: int) -> list[list[float]]:
    """Generate vectors of varying magnitude, clustered around five centroids."""
    centroids = np.random.default_rng(0).normal(size=(5, DIMENSIONS))
    rng = np.random.default_rng(seed)
    assigned_centroids = centroids[rng.integers(5, size=count)]
    noisy_vectors = assigned_centroids + rng.uniform(0.5, 1.1, (count, 1)) * rng.normal(
        size=(count, DIMENSIONS)
    )
    return (
        np.round(noisy_vectors * 4) * rng.choice([0.25, 1, 64], (count, 1))
    ).tolist()


def _make_edge_case_vectors() -> list[list | None]:
    padding = [1.0] * (DIMENSIONS - 1)
    return [
        None,
        [],
        padding,
        [0.0] * DIMENSIONS,
        *([value, *padding] for value in (None, math.nan, math.inf, -math.inf)),
    ]


def _make_index_records(rng: random.Random) -> list[dict]:
    def make_metadata() -> str | None:
        article = _make_article(rng, rng.choice([0, 100, 500, 200_000]))
        filing = {
            "url": _make_filing_link(rng.randrange(4)),
            "title": "Bolt filing",
            "symbol": "BOLT,ACME, X",
            "id": "2",
        }
        edge_cases = [None, '{"url": "cut', "[]", '{"id": 99}', '{"id": 2.5}']
        return rng.choice(
            [json.dumps(article)] * 10 + [json.dumps(filing)] * 3 + edge_cases
        )

    contents = [
        "Acme rose, ACME fell.",
        "Bolt_2 deal ½ Cogé",
        "acme bolt bolt deal rose",
        "...",
        "",
        None,
    ]
    vectors = _make_vectors(1, 45)
    keyed_vectors = [(f"k{n}", vector) for n, vector in enumerate(vectors)]
    keyed_vectors += [
        (key, vectors[0])
        for key in ["Z", "é", "\uff5e", "\U0001f4c8", "", None, *map(str, range(14))]
    ]
    keyed_vectors += [("hot", vector) for vector in _make_vectors(2, 30)]
    rng.shuffle(keyed_vectors)
    keyed_vectors += [
        (f"k{n}", vector) for n, vector in enumerate(_make_edge_case_vectors(), 1)
    ]
    return [
        {
            "seq": 3 * n - 5,
            "uploaded_at": _make_timestamp(3600 * (n - rng.choice([0, 0, 9]))),
            "id": key,
            "vector": vector,
        }
        | {"content": rng.choice(contents), "meta": make_metadata()}
        for n, (key, vector) in enumerate(keyed_vectors)
    ]


def _make_questions(rng: random.Random) -> list[dict]:
    texts = [
        "Why has Acme risen? Acme!",
        "BOLT DEAL {0} 100%s",
        "Und COGÉ?",
        "???",
        " \u00a0",
        "",
        None,
    ]
    vectors = (
        _make_vectors(3, 14) + _make_vectors(1, 45)[:1] + _make_edge_case_vectors()
    )
    return [
        {
            "query_id": n,
            "asked_at": _make_timestamp(3600 * rng.randrange(100)),
            "question": texts[n % 7],
            "vector": vector,
        }
        | {"symbol": rng.choice(["ACME", "BOLT", "X", " X", "", None])}
        for n, vector in enumerate(vectors)
    ]


def _make_corpus_files() -> list[dict]:
    ticker_listing = {
        "10": {"cik_str": 1, "ticker": "B"},
        "9": {"cik_str": 1, "ticker": "A", "title": "Acme"},
    }
    ticker_listing |= {
        "8": {"cik_str": 1, "ticker": None},
        "7": {"ticker": "N"},
        "x": {},
        "1.5": {},
        "6": [],
        "5": None,
    }
    jsonl_export = '{"a": "x\u2028y"}\r\n\n \u00a0\n{cut\n1\n1 2\nNaN\n{"a": 1, "a": 2}\n[1,]\nnull\r\r\n"last"'
    bodies = {
        "a/old.md/a b.md": b"Intro\n# One \r\nAcme  <b>rose</b> by 2% in May &amp; June\n#no\n####### no\n###### \n",
        "a/copy.md": "## Only\u2028# same line\x0c\n - - - - - - - - - -".encode()
        + b"\xff",
        "a/empty.md": b"",
        "a/tags.md": b"<!-- x -->",
        "a/UPPER.MD": b"# No",
        "a/old.md/x.md.bak": b"# No",
        "b/news.jsonl": jsonl_export.encode(),
        "b/empty.jsonl": b"",
        "b/no.JSONL": b"{}",
        "c/tickers.json": json.dumps(ticker_listing, indent=1).encode(),
        "c/cut_tickers.json": b'{"0": {"cik_str": 1}',
        "c/list_tickers.json": b"[]",
    }
    return [
        {"file_path": path, "modified_at": START_TIME, "body": body}
        for path, body in bodies.items()
    ]


def build() -> dict[str, list[dict]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(7)
    company_tickers = [
        (5, 1, "LATER"),
        (2, 1, None),
        (3, 1, "ACME"),
        (4, 3 * 10**9, "BOLT"),
        (6, None, "X"),
        (7, 2, None),
    ]
    watchlists = [
        (1, "ACME"),
        (1, "ACME"),
        (1, "BOLT"),
        (2, "*"),
        (2, "BOLT"),
        (3, None),
        (4, "acme"),
        (5, "NONE"),
    ]
    texts = [
        "a b c d e",
        "a b c d e ",
        "a b c d e f",
        " a  b\tc\u00a0d \U0001f4c8 e\nf " * 9,
        "x" * 50,
        " ",
        "",
        None,
    ]
    tables = {
        "news_versions": _make_news_versions(rng),
        "news_frames": _make_news_frames(rng),
        "news_lines": _make_news_lines(rng),
        "filing_polls": _make_filing_polls(rng),
        "filing_lines": _make_filing_lines(rng),
        "filing_elements": _make_filing_elements(rng),
        "web_responses": _make_web_responses(),
        "index_records": _make_index_records(rng),
        "corpus_files": _make_corpus_files(),
        "questions": _make_questions(rng),
        "company_tickers": [
            dict(zip(("row_no", "cik_str", "ticker"), row)) for row in company_tickers
        ],
        "watchlists": [dict(zip(("list_id", "ticker"), row)) for row in watchlists],
        "documents": [
            {"doc_id": n, "text": text} for n, text in enumerate(texts + texts[:1])
        ],
    }
    logged_questions = tables["questions"] + tables["questions"][:2] * 5
    tables["question_log"] = [
        row | {"query_id": n, "asked_at": _make_timestamp(n)}
        for n, row in enumerate(logged_questions)
    ]
    tables["file_responses"] = _make_file_responses()
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
