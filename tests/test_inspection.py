"""Tests for streaming progress metrics (steps, state, dropped rows), batch byte limits and work table cleanup."""

import os

from tests.support import assert_same_rows, collect_rows, write_rows
from tickerloom import session
from tickerloom.jobs import attention, lines, news_index, revisions
from tickerloom.streaming.inspection import read_progress
from tickerloom.streaming.runner import StreamOptions


def test_steps_are_inspected_by_name_without_changing_the_output(
    spark, handmade, tmp_path
):
    reports = []
    news_path = handmade.path("news_versions")
    options = StreamOptions(inspect=["read", "stepped"], on_progress=reports.append)
    inspected_rows = collect_rows(
        attention.track_attention(
            spark, news_path, f"{tmp_path}/watched", options=options
        )
    )
    assert_same_rows(
        inspected_rows,
        collect_rows(attention.track_attention(spark, news_path, f"{tmp_path}/plain")),
    )
    (progress,) = read_progress(spark, f"{tmp_path}/watched").collect()
    counts = {
        "read": len(handmade.rows("news_versions")),
        "stepped": len(inspected_rows),
    }
    assert {name: step.n_rows for name, step in progress.steps.items()} == counts
    assert [
        {name: step["n_rows"] for name, step in report["steps"].items()}
        for report in reports
    ] == [counts]
    assert '"n_seen"' in progress.steps["stepped"].example
    assert (
        progress.n_state_rows == len({row["symbol"] for row in inspected_rows})
        and progress.n_state_bytes > 0
    )


def test_output_tables_are_reported_as_steps(spark, handmade, tmp_path):
    options = StreamOptions(inspect=["*"])
    news_index.index_news(
        spark, handmade.path("news_lines"), str(tmp_path), options=options
    )
    counts = {
        name: step.n_rows
        for name, step in read_progress(spark, str(tmp_path)).first().steps.items()
    }
    assert counts == {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("rejects", "store")
    }


def test_rows_dropped_by_watermark_are_counted_per_batch(spark, tmp_path):
    for seq, times in enumerate([["00:01", "09:00"], ["00:02", "09:01"]]):
        timestamps = [f"2024-05-29T01:{time}Z" for time in times]
        rows = [
            {"seq": seq, "id": 1, "created_at": ts, "updated_at": ts}
            for ts in timestamps
        ]
        write_rows(tmp_path / "news" / str(seq), "news_versions", rows)
        revisions.close_windows(spark, f"{tmp_path}/news", f"{tmp_path}/out")
    progress = read_progress(spark, f"{tmp_path}/out").orderBy("batch_id").collect()
    assert [(row.n_dropped_late, row.n_state_rows) for row in progress] == [
        (0, 2),
        (0, 1),
        (1, 1),
        (0, 1),
    ]


def test_uneven_files_are_batched_by_max_bytes_and_work_tables_are_removed(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    for mtime, n_lines in enumerate([3, 1, 5, 2, 30, 4, 4], 1):
        (path := tmp_path / "in" / str(mtime)).write_text(
            "".join(f"{mtime}:{n:07}\n" for n in range(n_lines))
        )
        os.utime(path, (mtime, mtime))
    monkeypatch.setattr(
        session, "work_folder", lambda _, name: f"{tmp_path}/shared/{name}"
    )
    landed_df = lines.land_lines(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", options=StreamOptions(max_bytes=100)
    )
    ordered_lines = [row.raw_line for row in landed_df.orderBy("line_id").collect()]
    assert ordered_lines == [
        line
        for path in sorted((tmp_path / "in").iterdir())
        for line in path.read_text().split()
    ]
    batches = (
        spark.read.parquet(f"{tmp_path}/out/lines")
        .groupBy("batch")
        .count()
        .orderBy("batch")
        .collect()
    )
    assert [10 * n_lines for _, n_lines in batches] == [90, 20, 300, 80]
    assert not any((tmp_path / "shared").iterdir())
