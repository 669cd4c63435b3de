"""Extract plain text and passages from HTML fragments and full pages."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let

_PARAGRAPH_END_PATTERN = r"</[pP]>"
_BLOCK_TAG_PATTERN = r"(?i:/?(?:p|div|br|li|tr|h[1-6])(?=[\s/>]))"
# Only try the first <title>: if no closing tag follows it, none follows any later one either.
_TITLE_PATTERN = r"(?is)\A(?>.*?<title(?=[\s/>]))[^>]*+>(.*?)</title\s*>"
# Up to this many opening tags, scanning for each closing tag is cheaper than escaping the unclosed tags first.
_OPENING_TAG_THRESHOLD = 32
_CODE_ELEMENTS = ("script", "style")
_BOILERPLATE_ELEMENTS = ("head", "nav", "footer")

# Spark map lookups are linear scans, so the most common entities come first.
_NAMED_ENTITIES = {
    name: html5[f"{name};"]
    for name in ("quot", "amp", "lt", "gt", "nbsp", "apos", "mdash")
}
_NAMED_ENTITIES |= {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")
}
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(unescape(f"&#{code};") for code in range(128, 160))


def _replace_spans(
    html: Column, start_pattern: str, rest_pattern: str, instead: str = ""
) -> Column:
    """Replace each span matching ``<``, then ``start_pattern``, then ``rest_pattern`` with ``instead``.

    If one span is unterminated, all later ones are too. The second regex alternative then preserves the
    remaining text in a single match, which keeps the search linear.
    """
    return F.regexp_replace(
        html,
        rf"(?s)<(?:{start_pattern}{rest_pattern}|(?={start_pattern})(?<=(<))(.*))",
        f"$1$2{instead}",
    )


def _escape_unclosed_tags(html: Column, name: Column) -> Column:
    """Append a NUL to the name of each opening tag with no later closing tag. A NUL already there is doubled."""

    def build_pattern(template: str) -> Column:
        return F.replace(F.lit(template), F.lit("NAME"), name)

    def insert_markers(head: Column) -> Column:
        tail = F.substr(html, F.length(head) + 1)
        return F.concat(
            F.regexp_replace(head, build_pattern(r"(?i)<NAME(?=\x00)"), F.lit("$0\0")),
            F.regexp_replace(
                tail, build_pattern(r"(?i)<NAME(?=[\s/>\x00])"), F.lit("$0\0")
            ),
        )

    return let(
        F.coalesce(
            F.regexp_substr(html, build_pattern(r"(?is)\A.*>(?=[^>]*</NAME\s*>)")),
            F.lit(""),
        ),
        insert_markers,
    )


def _remove_elements(html: Column, tag_names: tuple[str, ...]) -> Column:
    """Remove the given elements and their contents. Unclosed elements are kept and do not cause quadratic scans."""
    name_pattern = "|".join(tag_names)
    opening_tag_pattern = rf"(?is)<({name_pattern})(?=[\s/>])"

    def remove_closed_elements(text: Column) -> Column:
        return F.regexp_replace(text, rf"{opening_tag_pattern}[^>]*+>.*?</\1\s*>", "")

    def apply_removal_strategy(text: Column) -> Column:
        escaped = F.aggregate(F.lit(list(tag_names)), text, _escape_unclosed_tags)
        fallback = F.regexp_replace(
            remove_closed_elements(escaped), rf"(?i)(<(?:{name_pattern}))\x00", "$1"
        )
        passthrough = F.when(
            ~text.contains("</") | ~text.rlike(f"</(?i:{name_pattern})"), text
        )
        fast_path = passthrough.when(
            F.regexp_count(text, F.lit(opening_tag_pattern)) <= _OPENING_TAG_THRESHOLD,
            remove_closed_elements(text),
        )
        return fast_path.otherwise(fallback)

    return let(html, apply_removal_strategy)


def _remove_code_and_comments(html: Column) -> Column:
    def remove_comments(text: Column) -> Column:
        return F.when(
            text.contains("<!--"), _replace_spans(text, "!--", ".*?-->")
        ).otherwise(text)

    return _remove_elements(let(html, remove_comments), _CODE_ELEMENTS)


def _decode_code_point(code: Column) -> Column:
    is_scalar_value = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(
            code.between(128, 159),
            F.substring(F.lit(_WINDOWS_1252_CHARACTERS), code - 127, 1),
        )
        .when(is_scalar_value, F.decode(utf32, "UTF-32"))
        .otherwise("\ufffd")
    )


def _decode_entity(name: Column) -> Column:
    hex_code = F.conv(F.regexp_extract(name, r"^#[xX]0*(\p{XDigit}{1,6})\z", 1), 16, 10)
    code = F.coalesce(
        F.substr(name, F.lit(2)).try_cast("int"), hex_code.try_cast("int")
    )
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")
    is_numeric = name.rlike(r"^#(?:[0-9]+|[xX]\p{XDigit}+)\z")
    return F.when(is_numeric, let(code, _decode_code_point)).otherwise(
        F.try_element_at(entity_map, name)
    )


def decode_entities(text: Column) -> Column:
    """Decode semicolon-terminated named and numeric HTML entities in a single pass."""

    def decode_segment(segment: Column, index: Column) -> Column:
        semicolon_pos = F.instr(segment, ";")
        decoded = F.concat(
            _decode_entity(F.substring_index(segment, ";", 1)),
            F.substr(segment, semicolon_pos + 1),
        )
        decoded_or_original = F.coalesce(
            F.when(semicolon_pos > 0, decoded), F.concat(F.lit("&"), segment)
        )
        return F.when(index == 0, segment).otherwise(decoded_or_original)

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def _extract_visible_text(html: Column) -> Column:
    decoded = decode_entities(_replace_spans(html, "[A-Za-z/!]", "[^>]*+>"))
    # Match every whitespace run except a single space, which needs no replacement.
    return F.trim(F.regexp_replace(decoded, r"(?U)\s(?:\s+|(?<! ))", " "))


def _split_passages(html: Column) -> Column:
    return F.array_remove(
        F.transform(F.split(html, _PARAGRAPH_END_PATTERN), _extract_visible_text), ""
    )


def plain_text(html: Column) -> Column:
    """Convert HTML to text: strip comments, scripts, styles and tags, decode entities and collapse whitespace."""
    return _extract_visible_text(_remove_code_and_comments(html))


def extract_article_passages(html: Column) -> Column:
    """Extract the plain text of each non-empty paragraph in an article body."""
    return _split_passages(_remove_code_and_comments(html))


def page_passages(html: Column) -> Column:
    """Extract the plain text of each non-empty block in a web page, excluding head, nav and footer elements."""
    body = _remove_elements(_remove_code_and_comments(html), _BOILERPLATE_ELEMENTS)
    return _split_passages(
        _replace_spans(body, _BLOCK_TAG_PATTERN, "[^>]*+>", instead="</p>")
    )


def page_title(html: Column) -> Column:
    """Return the plain text of a page's first title element, or null if there is none."""
    return _extract_visible_text(
        F.get(
            F.regexp_extract_all(
                _remove_code_and_comments(html), F.lit(_TITLE_PATTERN), 1
            ),
            0,
        )
    )
