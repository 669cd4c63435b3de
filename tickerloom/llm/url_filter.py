"""Classify URLs using site rules, falling back to weighted keyword matching when no rule applies.

A single Aho-Corasick pass finds all terms in the percent-decoded, lowercased URL. Terms match only on word boundaries,
so "essex" does not match "sex". A word made up entirely of terms, such as "freebets", matches each of them.

Rows are classified independently, so duplicates get identical results, and IDs and other columns may hold any value.
Null URLs are allowed and long URLs are never truncated. Empty input produces empty output. Input columns that share a
name with an output column are overwritten.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.steps import stored, sanitized_text

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]
_VERDICTS = ("allow", "block")

# A single match on one of these terms flags an adult, gambling, pharmacy-spam or piracy site.
STRICT_TERMS = "camgirl casino casinos cialis hentai keygen milf porn porno viagra warez xxx".split()
# Terms that are only suspicious in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bet bets betting escort escorts gambling jackpot nude nudes pills poker".split(),
        1.0,
    ),
    **dict.fromkeys("payday replica roulette sex sexy slots spam torrent".split(), 1.0),
    **dict.fromkeys(
        "ads bonus cam cams cash cheap click crack dating farm free girls hot loan loans".split(),
        0.5,
    ),
    **dict.fromkeys("pharmacy prize promo track tracker webcam win x".split(), 0.5),
}


class SiteRule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class Vocabulary:
    """Keywords that block a URL: one strict term, or enough distinct soft terms with enough total weight."""

    def __init__(
        self,
        strict: Iterable[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        least_soft_terms: int = 2,
        least_soft_weight: float = 1.5,
    ):
        self.least_soft_terms = least_soft_terms
        self.least_soft_weight = least_soft_weight
        self._strict = {term.lower() for term in strict}
        self._soft = {term.lower(): weight for term, weight in soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._soft.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def terms(self, url: str) -> set[str]:
        """Return the terms that reach a word boundary on both sides, directly or through adjacent terms."""
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        candidates, ends = [], set()
        for last_index, term in matches:
            start = last_index + 1 - len(term)
            if start in ends or not text[start - 1].isalpha():
                candidates.append((start, last_index + 1, term))
                ends.add(last_index + 1)
        matched_terms, starts = set(), set()
        for start, end, term in reversed(candidates):
            if end in starts or not text[end].isalpha():
                matched_terms.add(term)
                starts.add(start)
        return matched_terms

    def evidence(self, url: str) -> tuple[list[str], list[str], float]:
        """Return the matched strict terms, the matched soft terms and the total soft term weight."""
        terms = self.terms(url)
        soft_terms = sorted(terms - self._strict)
        return (
            sorted(terms & self._strict),
            soft_terms,
            sum(self._soft[term] for term in soft_terms),
        )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _with_inline_rule(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add the longest matching ``rule``, or null, from a list inlined in the query plan."""
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError("A rule's verdict must be allow or block.")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.verdict), _ascii_lower(F.lit(rule.host)), F.lit(rule.path)
            )
            for rule in ranked
        )
    )
    host, path = map(F.col, _ADDRESS_COLUMNS)

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule.host) | host.endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & path.startswith(rule.path)

    matching_rules = F.filter(
        rule_array.cast("array<struct<verdict string, host string, path string>>"),
        matches_url,
    )
    return pages.withColumn("rule", F.get(matching_rules, 0))


def _with_joined_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule``, or null, by joining a rules table of any size.

    Each URL path is truncated to every prefix length used by its domains' rules, and the prefixes are equi-joined.
    This avoids a per-site Cartesian product when a site has many pages and many rules.
    """
    rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("domain"),
        sanitized_text("path").alias("prefix"),
    )
    is_valid = (
        F.col("verdict").isin(*_VERDICTS).eqNullSafe(True) & F.col("domain").isNotNull()
    )
    n_invalid, max_labels = rules.agg(
        F.count_if(~is_valid), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    if n_invalid:
        raise ValueError(
            f"A rule needs a host and the verdict allow or block, which {n_invalid:,} lack."
        )
    rules = stored(
        rules.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )
    lengths_df = stored(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )

    domains = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, (max_labels or 1) + 1)
        )
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    urls_df = (
        pages.select(_ADDRESS_COLUMNS)
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(domains)))
    )
    prefixes_df = urls_df.join(lengths_df, "domain").withColumn(
        "prefix", F.explode(F.array_distinct(prefixes))
    )
    rule = F.struct(
        "verdict", F.col("domain").alias("host"), F.col("prefix").alias("path")
    )
    best_rule = F.max_by(
        rule, F.struct(F.length("domain") + F.length("prefix"), F.length("domain"))
    )
    matches_df = (
        prefixes_df.join(rules, ["domain", "prefix"])
        .groupBy(_ADDRESS_COLUMNS)
        .agg(best_rule.alias("rule"))
    )

    joined_df = pages.select(*_ADDRESS_COLUMNS, F.struct("*").alias("row")).join(
        stored(matches_df), _ADDRESS_COLUMNS, "left"
    )
    return joined_df.select(
        F.col("row").withField("rule", F.col("rule")).alias("row")
    ).select("row.*")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] | DataFrame = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``soft_weight`` columns.

    The host starts after the first ``://`` in ``url`` and ends at ``/``, ``?`` or ``#``. Without ``://``, host and path
    are empty. ``rule`` holds the host and path of the applied rule, or null if the verdict came from the vocabulary.
    The longest matching rule takes precedence; ties prefer the longer host, then block over allow.

    A short list of rules needs no shuffle. Pass a large blocklist as a DataFrame of ``verdict``, ``host`` and ``path``,
    where a null path is treated as empty. A rule with a missing host or an invalid verdict raises an error.
    """
    vocabulary = vocabulary or Vocabulary()
    result_type = pa.struct(
        [
            ("strict", pa.list_(pa.string())),
            ("soft", pa.list_(pa.string())),
            ("weight", pa.float64()),
        ]
    )

    @F.arrow_udf("struct<strict array<string>, soft array<string>, weight double>")
    def match_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            [vocabulary.evidence(url) for url in urls.to_pylist()], result_type
        )

    url = sanitized_text("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    with_rule = _with_joined_rule if isinstance(rules, DataFrame) else _with_inline_rule
    with_rule_df = with_rule(
        pages.withColumns({"host": _ascii_lower(host), "path": path}), rules
    )

    rule, matches = F.col("rule"), match_terms(url)
    is_suspect = (F.size(matches.soft) >= vocabulary.least_soft_terms) & (
        matches.weight >= vocabulary.least_soft_weight
    )
    term_verdict = F.when((F.size(matches.strict) > 0) | is_suspect, "block").otherwise(
        "allow"
    )
    return with_rule_df.withColumns(
        {
            "rule": F.concat(rule.host, rule.path),
            "verdict": F.coalesce(rule.verdict, term_verdict),
            "strict_terms": matches.strict,
            "soft_terms": matches.soft,
            "soft_weight": matches.weight,
        }
    )
