"""Detect and mask credentials using a single combined automaton.

All rules are compiled into one minimal automaton that scans the bytes in a single backward pass and marks where a match
of any rule starts. Only the few matched bytes are read again, to find where each match ends. The cost per byte
therefore does not grow with the number of rules.

Rows are scanned independently, so duplicate rows get identical results, and ids and other columns are unconstrained.
Null and empty texts have no secrets, and long texts are never truncated. Empty input produces empty output. Output
columns overwrite input columns of the same name.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.automata import SEPARATOR, Matcher, compile_patterns
from tickerloom.llm.steps import sanitized_text
from tickerloom.llm.words import lengths_to_offsets, slice_texts

MASK = "[SECRET]"
_SCAN_BYTES = 1 << 22


class SecretRule(NamedTuple):
    """A ``value`` pattern after an optional ``context``. A rule's matches are leftmost-longest and non-overlapping.

    Matches whose value has fewer than ``shortest`` characters are dropped.
    """

    kind: str
    value: str
    shortest: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=]+(\r?\n[A-Za-z0-9+/=]+)*",
        32,
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule("bearer", r"[\w.~+/=-]+", 16, "(?i:authorization: *(bearer|basic) +)"),
    SecretRule("url_password", r"[\w.~%!$&*+=-]+@", 4, r"://[\w.%+-]+:"),
    SecretRule("forge_token", "gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("payment_key", "[sr]k_live_[A-Za-z0-9]+", 24),
    SecretRule("cloud_api_key", r"AIza[\w-]+", 39),
)


class Secret(NamedTuple):
    """A match, as code point offsets with an exclusive end. The secret value starts at ``value_start``."""

    kind: str
    start: int
    value_start: int
    end: int


_SECRETS_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *((name, pa.int32()) for name in Secret._fields[1:])]
    )
)


class SecretScanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [
            (rule, Matcher(rule.context), Matcher(rule.value)) for rule in rules
        ]
        if not rules or any(
            value_matcher.ends(SEPARATOR, 0) for _, _, value_matcher in self._rules
        ):
            raise ValueError(
                "A scan needs at least one rule, and no rule's value may match the empty text."
            )
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self._automaton = compile_patterns(patterns, searching_backwards=True)

    def _matches(
        self, text: bytes, match_starts: list[tuple[int, int]]
    ) -> Iterator[Secret]:
        """Yield the matches in one text, given the (byte offset, rule index) of each candidate match."""
        text, last_match_ends, byte_offset, char_offset = (
            text + SEPARATOR,
            [0] * len(self._rules),
            0,
            0,
        )
        for start, rule_index in match_starts:
            if start < last_match_ends[rule_index]:
                continue
            rule, context_matcher, value_matcher = self._rules[rule_index]
            candidates = (
                (pos, value_matcher.ends(text, pos))
                for pos in reversed(context_matcher.ends(text, start))
            )
            value_start, last_match_ends[rule_index] = next(
                (pos, ends[-1]) for pos, ends in candidates if ends
            )
            char_offset = char_offset + len(
                text[byte_offset:start].decode(errors="ignore")
            )
            byte_offset = start
            context_len = len(text[start:value_start].decode(errors="ignore"))
            value_len = len(
                text[value_start : last_match_ends[rule_index]].decode(errors="replace")
            )
            if value_len >= rule.shortest:
                yield Secret(
                    rule.kind,
                    char_offset,
                    char_offset + context_len,
                    char_offset + context_len + value_len,
                )

    def scan(self, texts: pa.Array) -> Iterator[list[Secret]]:
        """Yield the secrets in each text, sorted by start offset and then by rule order."""
        is_accepting = self._automaton.complete.any(axis=1)
        for chunk in slice_texts(texts, _SCAN_BYTES):
            encoded = texts[chunk].cast(pa.large_binary()).to_pylist()
            data = SEPARATOR.join(encoded)
            states = self._automaton.run(data[::-1])[::-1]
            starts = np.flatnonzero(is_accepting[states])
            starts = starts[np.frombuffer(data, np.uint8)[starts] & 0xC0 != 0x80]
            start_indices, rule_indices = np.nonzero(
                self._automaton.complete[states[starts]]
            )
            starts = starts[start_indices]
            text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
            bounds = np.searchsorted(starts, text_offsets).tolist()
            for text, text_offset, low, high in zip(
                encoded, text_offsets, bounds, bounds[1:]
            ):
                match_starts = list(
                    zip(
                        (starts[low:high] - text_offset).tolist(),
                        rule_indices[low:high].tolist(),
                    )
                )
                yield list(self._matches(text, match_starts))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``value_start`` and ``end`` of each match in ``text``."""
    scanner = SecretScanner(rules)

    @F.arrow_udf("array<struct<kind string, start int, value_start int, end int>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.scan(texts)), _SECRETS_TYPE)

    return docs.withColumn("secrets", find_secrets_udf(sanitized_text()))


def _mask_text(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in sorted(secrets, key=lambda secret: secret.value_start):
        if secret.value_start >= cursor:
            parts += [text[cursor : secret.value_start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace every secret value in ``text`` with ``mask``. Overlapping values share one mask, and nulls stay null."""
    scanner = SecretScanner(rules)

    @F.arrow_udf("string")
    def mask_secrets_udf(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                _mask_text(text.as_py(), secrets, mask) if secrets else None
                for text, secrets in scanned
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(mask_secrets_udf(sanitized_text()), "text")
    )
