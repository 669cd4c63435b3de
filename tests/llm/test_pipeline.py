"""End-to-end tests that each pipeline stage's changes propagate to the tokenized output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_text
from tickerloom.llm.queries import table, resolve_tokenizer_path
from tickerloom.llm.steps import stored

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(folder, **rows_by_table: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # The low-quality text and the credential are synthetic test data.
    clean = {doc_id: generate_text(doc_id, 100 + 3 * doc_id) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", "### ")
        for doc_id in range(40, 60)
    }
    injected = {
        60: clean[1],
        61: clean[2] + " more",
        62: f"{generate_text(62, 100)} {generate_text(99, 30)}",
    }
    injected[63] = f"{generate_text(63, 150)} token=abcdefgh"
    rows = [
        *(clean | low_quality | injected).items(),
        (3, clean[3]),
        (None, generate_text(64, 150)),
        (70, None),
        (71, ""),
        (72, ""),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in [*range(5, 55), 70, 71, 72]]
    folder = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, generate_text(99, 30))]
    )

    docs, removed_ids = (
        table(spark, folder, "documents").selectExpr(
            "*", "1 AS keep", "2 AS ids", "3 AS row"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stored(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [[*low_quality, 70, 71, 72], [3, 60, 61], [62], []]

    retained = collect_by_id(docs)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    assert retained[63]["text"].endswith(" token=[SECRET]") and retained[63][
        "n_chars"
    ] == len(retained[63]["text"])
    assert all(retained[doc_id]["text"] == text for doc_id, text in clean.items())
    tokens = {
        doc_id: row["ids"]
        for doc_id, row in collect_by_id(
            corpus_pipeline.tokenize(spark, docs, folder)
        ).items()
    }
    assert tokens == {
        doc_id: tokenizer.encode(row["text"], add_special_tokens=False).ids
        for doc_id, row in retained.items()
    }


def test_null_empty_and_long_texts_pass_all_stages_without_labels(spark, tmp_path):
    # The credential is synthetic test data.
    long_text = generate_text(1, 150_000)
    benchmark_text = generate_text(2, 30)
    texts = [
        None,
        "",
        "word",
        f"{long_text} token=abcdefgh",
        long_text,
        f"{generate_text(3, 150_000)} {benchmark_text}",
    ]
    folder = write_tables(
        tmp_path, documents=list(enumerate(texts, 1)), benchmark=[(1, benchmark_text)]
    )
    expected_ids = (
        Tokenizer.from_file(resolve_tokenizer_path())
        .encode(f"{long_text} token=[SECRET]", add_special_tokens=False)
        .ids
    )
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == {
        1: 0,
        2: 0,
        3: 1,
        4: len(expected_ids),
    }
    assert actual[4]["ids"] == expected_ids


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    conditions = {
        "first": "doc_id > 1",
        "second": "isnull(assert_true(doc_id < 4, 'made-up failure'))",
    }
    stage_calls = []

    def make_filter_stage(name: str):
        def stage(spark, docs, folder):
            stage_calls.append(name)
            return docs.filter(conditions[name])

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_filter_stage(name)) for name in conditions],
    )
    folder = write_tables(tmp_path, documents=[(doc_id, "word") for doc_id in range(5)])
    output_path = f"{tmp_path}/out"
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run_pipeline(spark, folder, output_path)
    conditions["second"] = "doc_id < 4"
    assert sorted(
        collect_by_id(corpus_pipeline.run_pipeline(spark, folder, output_path))
    ) == [2, 3]
    assert stage_calls == ["first", "second", "second"]

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run_pipeline(
            spark, write_tables(tmp_path / "other"), output_path
        )
