"""Decode, clean, chunk and tokenise text. All whitespace matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.arrays import chunk_array

PASSAGE_SEPARATOR = "\n\n"

# Each cleaning preset is a flag for stripping tags (<.*?>) and a pattern for what else to remove: loading
# placeholders and dash separators ("loading"), layout characters ("markup"), or layout characters plus everything
# except ASCII letters, digits and whitespace ("alnum"). Dash separators are matched in short segments because a
# repeated group would overflow the JVM stack on a long one.
_LAYOUT_PATTERN = r"\t|\n+|&nbsp;"
CLEANING_PRESETS = {
    "plain": (False, None),
    "loading": (False, r"(?i)\bloading\s*\.*\s*|\s*--\s*-\s*"),
    "markup": (True, _LAYOUT_PATTERN),
    "alnum": (True, _LAYOUT_PATTERN + r"|[^a-zA-Z0-9\s]"),
}
# Characters ignored, in addition to tags, when checking whether an element is empty.
_NON_TEXT_PATTERN = _LAYOUT_PATTERN + r"|[^a-zA-Z0-9\s-]"

PAGE_BREAK_PATTERN = r"\f|<PAGE>"
_HEADING_PATTERN = r"#{1,6} "


def decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of two or more whitespace characters with a single space, then trim."""
    return strip(F.regexp_replace(text, r"(?U)\s{2,}", " "))


def _replace_tags_with_tabs(text: Column) -> Column:
    """Replace each tag with a tab, which the layout pattern then removes.

    The rest of a line after an unclosed ``<`` is skipped in one match, which a single combined pattern could not do.
    """
    return F.regexp_replace(text, r"<[^>\n]*+>|(<[^\n]*)", "$1\t")


def apply_preset(collapsed_text: Column, preset: str) -> Column:
    """Remove a cleaning preset's matches from text whose whitespace is already collapsed, then trim again."""
    strip_tags, pattern = CLEANING_PRESETS[preset]
    if pattern is None:
        return collapsed_text
    return strip(
        F.regexp_replace(
            _replace_tags_with_tabs(collapsed_text) if strip_tags else collapsed_text,
            f"(?U){pattern}",
            "",
        )
    )


def clean(text: Column, preset: str) -> Column:
    """Clean the text with one of ``CLEANING_PRESETS``, preserving nulls."""
    return apply_preset(collapse_whitespace(text), preset)


def has_text(text: Column) -> Column:
    """Check whether the text has content other than markup and punctuation. Dashes and spaces count as content."""
    return text.isNotNull() & ~_replace_tags_with_tabs(text).rlike(
        rf"(?U)\A(?:{_NON_TEXT_PATTERN})*+\z"
    )


def pages(text: Column) -> Column:
    """Split the text on page breaks, keeping empty pages."""
    return F.split(text, PAGE_BREAK_PATTERN)


def split_markdown_sections(markdown: Column) -> Column:
    """Split Markdown before each heading, keeping any preamble. Concatenating the sections reproduces the input."""
    return F.array_remove(F.split(markdown, rf"(?md)^(?={_HEADING_PATTERN})"), "")


def extract_section_title(section: Column) -> Column:
    """Return the heading that a section starts with, or null if it has none."""
    title_pattern = rf"\A{_HEADING_PATTERN}([^\n]*)"
    return F.when(
        section.rlike(title_pattern), strip(F.regexp_extract(section, title_pattern, 1))
    )


def chunk_by_words(text: Column, size: int) -> Column:
    """Split text into chunks of ``size`` words. Trailing spaces are kept, so the chunks concatenate to the input."""
    return F.regexp_extract_all(text, F.lit(rf"(?!\z)(?:[^ ]*+ ?+){{{size}}}"), 0)


def chunk_by_passages(passages: Column, size: int) -> Column:
    """Join each group of ``size`` consecutive passages into a chunk, with blank lines between passages."""
    return F.transform(
        chunk_array(passages, size),
        lambda group: F.array_join(group, PASSAGE_SEPARATOR),
    )


def words(text: Column) -> Column:
    """Extract maximal runs of letters and decimal digits, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def tokens(text: Column) -> Column:
    """Extract lowercase words. Lowercasing comes last because it can add combining marks that would split a word."""
    joined = F.array_join(words(F.coalesce(text, F.lit(""))), " ")
    return F.array_remove(F.split(F.lower(joined), " "), "")


def stable_id(*cols: Column | str) -> Column:
    """Hash the given columns into a deterministic ID that is stable across reruns and replays."""
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    return F.sha2(F.to_json(F.array(*string_cols)), 256)
