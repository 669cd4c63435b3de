"""Parse files into text elements. Plain text is handled in the JVM and binary formats by a pluggable parser."""

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import PASSAGE_SEPARATOR, decode_utf8, is_blank, pages

PDF = "application/pdf"
PNG = "image/png"
PLAIN_TEXT = "text/plain"
# Magic bytes of the binary formats used for filings.
FILE_SIGNATURES = {
    PDF: b"%PDF-",
    PNG: b"\x89PNG\r\n\x1a\n",
    "image/jpeg": b"\xff\xd8\xff",
    "image/gif": b"GIF8",
    "image/tiff": b"II*\x00",
}
# End-of-file markers, used to detect truncated files.
FILE_TRAILERS = {
    PDF: (b"\n%%EOF", b"\n%%EOF\n", b"\n%%EOF\r\n"),
    PNG: (b"IEND\xaeB`\x82",),
}
LAYOUT_SCHEMA = "filetype string, page_number int, width int, height int, x int, y int"

# Takes a file's bytes and name and returns each element's text and metadata (e.g. ``LAYOUT_SCHEMA`` fields). May raise.
Parser = Callable[[bytes, str], Iterable[tuple[str, dict]]]

_PARSED_SCHEMA = "elements array<struct<text:string,meta:string>>, reject_reason string"
_NULL_LAYOUT = dict.fromkeys(column.split()[0] for column in LAYOUT_SCHEMA.split(","))
_PDF_PAGE_OR_TEXT = re.compile(
    rb"(?m)^/MediaBox \[0 0 (\d+) (\d+)\]$|^BT (-?\d+) (-?\d+) Td \((.*)\) Tj ET$"
)


def _pdf_paragraphs(body: bytes) -> Iterator[tuple[bytes, dict]]:
    page = {}
    for width, height, x, y, text in _PDF_PAGE_OR_TEXT.findall(body):
        if width:
            page = {
                "page_number": page.get("page_number", 0) + 1,
                "width": int(width),
                "height": int(height),
            }
        else:
            yield re.sub(rb"\\(.)", rb"\1", text), page | {"x": int(x), "y": int(y)}


def _png_paragraphs(body: bytes) -> Iterator[tuple[bytes, dict]]:
    offset, (width, height) = len(FILE_SIGNATURES[PNG]), struct.unpack_from(
        ">II", body, 16
    )
    while offset < len(body):
        length, chunk_type = struct.unpack_from(">I4s", body, offset)
        if chunk_type == b"tEXt":
            yield body[offset + 8 : offset + 8 + length].partition(b"\0")[2], dict(
                page_number=1, width=width, height=height
            )
        offset += length + 12


def embedded_text(body: bytes, name: str) -> Iterator[tuple[str, dict]]:
    """Extract only the uncompressed text embedded in a PDF or PNG, as an offline substitute for a parsing service."""
    filetype = next(
        mime
        for mime, signature in FILE_SIGNATURES.items()
        if body.startswith(signature)
    )
    if filetype not in FILE_TRAILERS:
        raise ValueError(f"{filetype} needs a parser that recognises characters")
    if not body.endswith(FILE_TRAILERS[filetype]):
        raise ValueError("the file is cut off")
    for text, layout in (_pdf_paragraphs if filetype == PDF else _png_paragraphs)(body):
        yield text.decode("latin-1"), _NULL_LAYOUT | {"filetype": filetype} | layout


def detect_file_type() -> Column:
    """Detect the MIME type from ``body``. A ``url`` ending in .txt means text, unless it is a complete PDF or PNG."""
    body = F.col("body")
    has_signature = {
        mime: F.startswith("body", F.lit(signature))
        for mime, signature in FILE_SIGNATURES.items()
    }
    trailer_matches = {
        mime: F.array(*[F.endswith(body, F.lit(trailer)) for trailer in trailers])
        for mime, trailers in FILE_TRAILERS.items()
    }
    complete_types = [
        F.when(
            has_signature[mime] & F.array_contains(trailer_matches[mime], True), mime
        )
        for mime in FILE_TRAILERS
    ]
    extension_type = F.when(F.col("url").endswith(".txt"), PLAIN_TEXT)
    return F.coalesce(
        *complete_types,
        extension_type,
        *[F.when(matches, mime) for mime, matches in has_signature.items()],
    )


def _page_paragraphs(page: Column, index: Column) -> Column:
    layout = F.struct(F.lit(PLAIN_TEXT), index + 1, *[F.lit(None)] * 4).cast(
        f"struct<{LAYOUT_SCHEMA}>"
    )
    meta = F.to_json(layout, {"ignoreNullFields": "false"}).alias("meta")
    return F.transform(
        F.split(page, PASSAGE_SEPARATOR),
        lambda text: F.struct(text.alias("text"), meta),
    )


def _parse_file(
    body: bytes | None, name: str, filetype: str | None, parser: Parser
) -> dict:
    if body is None:
        return {}
    try:
        return {
            "elements": [
                (text, json.dumps({"filetype": filetype, **meta}))
                for text, meta in parser(body, name)
            ]
        }
    except Exception as error:
        return {"reject_reason": f"parse_failed: {error}"}


def parse_elements(files: DataFrame, parser: Parser = embedded_text) -> DataFrame:
    """Parse each ``url`` and ``body`` into non-blank elements. A failed file yields one row with ``reject_reason``."""

    def parse(bodies: pa.Array, names: pa.Array, filetypes: pa.Array) -> pa.Array:
        elements_type = pa.list_(pa.struct({"text": pa.string(), "meta": pa.string()}))
        result_type = pa.struct(
            {"elements": elements_type, "reject_reason": pa.string()}
        )
        results = [
            _parse_file(*(value.as_py() for value in file), parser)
            for file in zip(bodies, names, filetypes)
        ]
        return pa.array(results, result_type)

    body, filetype = F.col("body"), F.col("filetype")
    parsed = F.arrow_udf(parse, _PARSED_SCHEMA)(
        F.when(filetype != PLAIN_TEXT, body), "url", filetype
    )
    paragraphs = F.flatten(F.transform(pages(decode_utf8(body)), _page_paragraphs))
    elements = F.when(filetype == PLAIN_TEXT, paragraphs).otherwise(parsed.elements)
    input_error = F.when(F.zeroifnull(F.octet_length(body)) == 0, "no_body").when(
        filetype.isNull(), "unknown_type"
    )
    parsed_df = files.withColumn("filetype", detect_file_type()).select(
        F.col("url").alias("source_url"),
        F.coalesce(input_error, parsed.reject_reason).alias("reject_reason"),
        F.filter(elements, lambda element: ~is_blank(element["text"])).alias(
            "elements"
        ),
    )
    exploded_df = parsed_df.select(
        "source_url",
        "reject_reason",
        F.posexplode_outer("elements").alias("element_index", "element"),
    )
    reason = F.coalesce(
        "reject_reason", F.when(F.col("element").isNull(), "no_text")
    ).alias("reject_reason")
    return exploded_df.select("source_url", "element_index", "element.*", reason)


def with_layout(elements: DataFrame) -> DataFrame:
    """Extract the ``LAYOUT_SCHEMA`` fields from the ``meta`` JSON into top-level columns."""
    layout_df = elements.withColumn("_layout", F.from_json("meta", LAYOUT_SCHEMA))
    return layout_df.select(*elements.drop("meta").columns, "_layout.*", "meta")
