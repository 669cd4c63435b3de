"""Tests that each query returns the same rows as its DuckDB reference SQL."""

import pytest

from tests.support import assert_same_rows, collect_rows
from tickerloom.plans import (
    documents,
    documents_sql,
    feeds,
    feeds_sql,
    filings,
    filings_sql,
    index,
    index_sql,
    retrieval,
    retrieval_sql,
    revisions,
    revisions_sql,
    symbols,
    symbols_sql,
)

SQL_BY_QUERY = {
    documents.corpus_scan: documents_sql.NOTE_FILES,
    documents.split_words: documents_sql.WORD_CHUNKS,
    feeds.fetch_health: feeds_sql.FETCH_HEALTH,
    feeds.fetch_urls: feeds_sql.FETCH_OUTCOMES,
    feeds.flatten_frames: feeds_sql.FRAME_ARTICLES,
    feeds.landed_snapshots: feeds_sql.LANDED_SNAPSHOTS,
    feeds.merged_sources: feeds_sql.MERGED_SOURCES,
    feeds.split_rejects: feeds_sql.REJECTS_BY_MODE,
    feeds.subscribe_symbols: feeds_sql.WATCHLIST_MATCHES,
    filings.collect_symbols: filings_sql.SOURCE_SYMBOLS,
    filings.dedupe_with_expiry: filings_sql.PASSED_AFTER_QUIET_HOUR,
    filings.propagate_symbols: filings_sql.ELEMENTS_WITH_SYMBOLS,
    index.index_backfill: index_sql.BACKFILL_TASKS,
    index.index_compaction: index_sql.COMPACTED_INDEX,
    index.index_conform: index_sql.UPLOAD_VALIDATION,
    index.index_expiry: index_sql.EXPIRY_STATUS,
    index.loaded_index: index_sql.LOADED_INDEX,
    index.write_documents_fail: index_sql.DUPLICATE_IDS,
    index.write_documents_skip: index_sql.FIRST_UPLOADS,
    retrieval.assemble_context: retrieval_sql.CONTEXTS,
    retrieval.hybrid_search: retrieval_sql.FUSED_HITS,
    retrieval.keyword_search: retrieval_sql.KEYWORD_HITS,
    retrieval.knn_by_symbol: retrieval_sql.NEAREST_BY_SYMBOL,
    retrieval.knn_distinct_sources: retrieval_sql.NEAREST_SOURCES,
    retrieval.knn_exact: retrieval_sql.NEAREST_RECORDS,
    retrieval.knn_fresh: retrieval_sql.NEAREST_RECENT_AS_OF,
    retrieval.standing_question_alerts: retrieval_sql.ALERTS,
    revisions.closed_windows: revisions_sql.CLOSED_WINDOWS,
    revisions.collect_session: revisions_sql.SESSIONS,
    revisions.collect_sliding: revisions_sql.SLIDING_WINDOWS,
    revisions.collect_tumbling: revisions_sql.TUMBLING_WINDOWS,
    revisions.dedupe_first_seen: revisions_sql.FIRST_SEEN,
    revisions.detect_revisions: revisions_sql.REVISED_VERSIONS,
    revisions.first_in_window: revisions_sql.FIRST_IN_WINDOW,
    revisions.late_versions: revisions_sql.LATE_VERSIONS,
    revisions.news_revisions: revisions_sql.NEWS_REVISIONS,
    revisions.parse_event_time: revisions_sql.EVENT_TIMES,
    revisions.revision_history: revisions_sql.REVISION_HISTORY,
    revisions.revision_stage_counts: revisions_sql.REVISION_STAGE_COUNTS,
    revisions.revision_window_sweep: revisions_sql.WINDOW_SWEEP,
    revisions.upsert_latest_articles: revisions_sql.LATEST_ARTICLES,
    revisions.windows_closed_by_the_clock: revisions_sql.WINDOWS_CLOSED_BY_TIMEOUT,
    symbols.news_around_filings: symbols_sql.FILING_COVERAGE,
    symbols.symbol_activity: symbols_sql.SYMBOL_ACTIVITY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        collect_rows(query(spark, tables.folder)), tables.sql(SQL_BY_QUERY[query])
    )
