"""Convert articles, web pages and notes to plain-text documents and chunks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import text
from tickerloom.functions.arrays import chunk_array, let, running_totals
from tickerloom.functions.html import (
    extract_article_passages,
    page_passages,
    page_title,
    plain_text,
)
from tickerloom.functions.json import as_string
from tickerloom.operators.rows import compute_once

PASSAGES_PER_ARTICLE_CHUNK = 5
PASSAGES_PER_PAGE_CHUNK = 200
WORDS_PER_CHUNK = 5


def build_news_documents(
    news: DataFrame, text_fields: Sequence[str] = ("headline", "summary", "url")
) -> DataFrame:
    """Convert ``content`` and the other text fields to plain text, dropping articles with no content."""
    text_cols = ["content", *text_fields]
    stripped = compute_once(
        news, "_texts", F.transform(F.array(*text_cols), plain_text)
    )
    fields = {name: F.col("_texts")[index] for index, name in enumerate(text_cols)}
    return stripped.withColumns(fields).drop("_texts").filter(F.col("content") != "")


def meta_to_plain_text(meta: Column) -> Column:
    """Convert every top-level string in the metadata to plain text."""
    return F.transform_values(
        meta,
        lambda _, value: F.coalesce(
            plain_text(as_string(value)).cast("variant"), value
        ),
    )


def _clean_passages(passages: Column, preset: str) -> Column:
    # Whitespace is already collapsed in plain text.
    if preset == "plain":
        return passages
    return F.array_remove(
        F.transform(passages, lambda passage: text.clean(passage, preset)), ""
    )


def chunk_article(
    html: Column, size: int = PASSAGES_PER_ARTICLE_CHUNK, preset: str = "plain"
) -> Column:
    """Split an article body into chunks, cleaning its passages with ``preset``. Return null if it has no text."""
    return text.chunk_by_passages(
        _clean_passages(extract_article_passages(html), preset), size
    )


def page_chunks(
    body: Column, size: int = PASSAGES_PER_PAGE_CHUNK, preset: str = "loading"
) -> Column:
    """Split a fetched page into chunks, removing loading placeholders and dash separators by default."""
    return text.chunk_by_passages(
        _clean_passages(page_passages(text.decode_utf8(body)), preset), size
    )


def chunk_note(
    body: Column, size: int = WORDS_PER_CHUNK, preset: str = "plain"
) -> Column:
    """Split a text file's plain text into word chunks."""
    return text.chunk_by_words(
        text.apply_preset(plain_text(text.decode_utf8(body)), preset), size
    )


def split_passages(
    news: DataFrame, size: int = PASSAGES_PER_ARTICLE_CHUNK
) -> DataFrame:
    """Explode each article's ``content`` into one row per chunk, with ``chunk_index`` and ``n_passages``."""
    other_cols = [name for name in news.columns if name != "content"]
    chunks = F.posexplode(
        chunk_array(extract_article_passages(F.col("content")), size)
    ).alias("chunk_index", "passages")
    return news.select(*other_cols, chunks).select(
        *other_cols,
        "chunk_index",
        F.size("passages").alias("n_passages"),
        F.array_join("passages", text.PASSAGE_SEPARATOR).alias("content"),
    )


def split_words(documents: DataFrame, size: int = WORDS_PER_CHUNK) -> DataFrame:
    """Explode each ``text`` into one row per word chunk, with ``chunk_index`` and its offset ``char_start``."""

    def with_end_offsets(chunks: Column) -> Column:
        end_offsets = running_totals(F.transform(chunks, lambda chunk: F.length(chunk)))
        return F.arrays_zip(chunks, end_offsets).cast(
            "array<struct<content:string,char_end:int>>"
        )

    other_cols = [name for name in documents.columns if name != "text"]
    chunks = F.posexplode(
        let(text.chunk_by_words(F.col("text"), size), with_end_offsets)
    ).alias("chunk_index", "chunk")
    char_start = F.col("chunk.char_end") - F.length("chunk.content")
    return documents.select(*other_cols, chunks).select(
        *other_cols, "chunk_index", char_start.alias("char_start"), "chunk.content"
    )


def build_page_documents(fetch_results: DataFrame) -> DataFrame:
    """Extract the title and text of each successfully fetched HTML page."""
    html = text.decode_utf8(F.col("body"))
    pages = fetch_results.filter(
        F.col("fetched") & F.col("content_type").startswith("text/html")
    )
    return pages.select(
        "url", page_title(html).alias("title"), page_passages(html).alias("passages")
    ).select(
        "url",
        "title",
        F.size("passages").alias("n_passages"),
        F.array_join("passages", text.PASSAGE_SEPARATOR).alias("content"),
    )


def note_sections(files: DataFrame) -> DataFrame:
    """Split each Markdown file into one element per heading, plus one for any text before the first heading."""
    sections = F.posexplode(
        text.split_markdown_sections(text.decode_utf8(F.col("body")))
    ).alias("element_index", "text")
    title = text.extract_section_title(F.col("text")).alias("title")
    return files.select("file_path", sections).select(
        "file_path", "element_index", title, "text"
    )
