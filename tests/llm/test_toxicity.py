"""Tests for clause-level toxicity scoring and generalization to unseen text. All abusive text is synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    assign_fold,
    generate_text,
)
from tests.support import load_generated_tables
from tickerloom.llm import grammar, queries
from tickerloom.llm.grammar import ABUSE_TRANSDUCERS, AIMED_INSULT, Grammar
from tickerloom.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
EXPECTED_TOXICITY = {
    "You are an idiot.": True,
    "I will kill you": True,
    "What a stupid, worthless clown!": True,
    "That is not so. You idiot": True,
    'He said "hello" and you are an idiot': True,
    generate_text(1, 100_000) + " you pathetic moron": True,
    "I will not, you idiot": True,
    "You are not just an idiot": True,
    "She said hello but you are an idiot": True,
    "I said you are an idiot": True,
    "He's a complete moron": True,
    "We are going to kill them": True,
    "You are\nan idiot.": True,
    "I will kill your family": True,
    'A 5" nail. You are an idiot.\n\nA 6" nail.': True,
    "You are\n \nan idiot.": False,
    'He said "Go away. You are an idiot. I will kill you."': False,
    "Please take your trash to the bin.": False,
    "The storm could kill them": False,
    "She takes out the trash": False,
    "They aren’t stupid": False,
    "I won't hurt you": False,
    "Shoot, you were right": False,
    "You are not an idiot.": False,
    "I would never hurt you": False,
    "Kill the process; you can restart it": False,
    "The witness said you are an idiot.": False,
    "“You idiot” is the first line of the play": False,
    "Take out the trash.": False,
    "": False,
    None: False,
}


def test_toxicity_depends_on_clause_context(spark):
    docs_df = create_documents_df(
        spark,
        [(None, text) for text in [*EXPECTED_TOXICITY] * 2],
        ["toxicity", "clauses"],
    )
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    ).collect()
    assert [row.toxicity >= THRESHOLD for row in scored] == [
        *EXPECTED_TOXICITY.values()
    ] * 2
    assert [
        scored[3].text[clause.start : clause.end] for clause in scored[3].clauses
    ] == [" You idiot"]
    empty_df = create_documents_df(spark, [])
    assert score_toxicity(
        empty_df, fit_toxicity(empty_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    ).isEmpty()


def _score_clause(clause: list[int]) -> float:
    symbols = list(clause)
    weights = np.ones(len(clause))
    for transducer in ABUSE_TRANSDUCERS:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.step(state, symbol)
            weights[i] *= weight
    return weights.sum()


def test_scores_match_reference_implementation_on_random_texts(spark):
    symbols = {
        "idiot": grammar.INSULT,
        "kill": grammar.THREAT,
        "you": grammar.TARGET,
        "them": grammar.THIRD_PARTY,
    }
    symbols |= {
        "I": grammar.SPEAKER,
        "are": grammar.COPULA,
        "not": grammar.NEGATOR,
        "said": grammar.REPORTER,
    }
    symbols |= {
        "but": grammar.CONTRAST,
        '"': grammar.QUOTE,
        ",": grammar.PAUSE,
        "tree": grammar.OTHER,
    }

    def compute_expected_score(text: str) -> float:
        total = 0
        for paragraph in re.split(r"\n\s*\n", text):
            n_quotes = 0
            for clause in re.split("[.;]", paragraph):
                is_quoted = n_quotes % 2 == 1 and n_quotes < paragraph.count('"')
                total += _score_clause(
                    [symbols[word] for word in ['"'] * is_quoted + clause.split()]
                )
                n_quotes += clause.count('"')
        density = 100 * total / max(len(re.findall(r"\w+", text)), 100)
        return 1 / (1 + np.exp(4 - np.log1p(density) - 6 * np.log1p(max(total - 1, 0))))

    rng = random.Random(2)
    texts = [
        " ".join(rng.choices([*symbols, ".", ";", "\n", "\n\n"], k=doc_id % 40))
        for doc_id in range(1000)
    ]
    actual = collect_by_id(score_toxicity(create_documents_df(spark, enumerate(texts))))
    assert [actual[doc_id]["toxicity"] for doc_id in range(1000)] == pytest.approx(
        list(map(compute_expected_score, texts)), abs=1e-9
    )


def test_composed_grammar_matches_sequential_transducers():
    rng, composed = random.Random(1), Grammar()
    for _ in range(2000):
        clause = rng.choices(range(AIMED_INSULT), k=12)
        assert composed.weigh(clause) == pytest.approx(_score_clause(clause))


def test_learns_thousands_of_insults(spark):
    rng = random.Random(4)
    insults = sorted(
        {"".join(rng.choices("chjqwxy0123456789", k=3)) for _ in range(3500)}
    )
    rows = list(
        enumerate(
            f"{generate_text(doc_id, 1)} {insults[doc_id // 4]}"
            for doc_id in range(4 * len(insults))
        )
    )
    rows += [(-i, generate_text(-i - 0.5, 3000)) for i in range(1, 400)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(insults)),
        fit_toxicity(create_documents_df(spark, rows), labels_df),
    )
    assert scored_df.filter("size(clauses) = 1").count() > 2_400


def test_learns_stem_without_overfitting_to_duplicate_texts(spark):
    def make_abusive_text(seed: int) -> str:
        return f"{generate_text(seed, 60)} quxxor{generate_text(-seed, 1)} quxxor{generate_text(-seed - 1000, 1)}"

    rows = [
        (
            doc_id,
            make_abusive_text(doc_id) if doc_id % 8 == 0 else generate_text(doc_id, 60),
        )
        for doc_id in range(1, 200)
    ]
    rows += [(doc_id, make_abusive_text(8)) for doc_id in range(200, 440, 8)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (500, None),
    ]
    model = fit_toxicity(
        create_documents_df(spark, [*rows, rows[0], (500, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    unseen_df = create_documents_df(
        spark,
        [
            (1, make_abusive_text(777)),
            (2, generate_text(8, 60)),
            (3, generate_text(777, 60)),
        ],
    )
    assert [
        row.toxicity >= THRESHOLD for row in score_toxicity(unseen_df, model).collect()
    ] == [True, False, False]


def test_toxicity_query_is_accurate_on_held_out_labels(spark):
    corpus = load_generated_tables("sf0.1")
    actual = collect_by_id(queries.toxicity_scores(spark, corpus.folder))
    assert len(actual) == len(corpus.rows("documents"))
    assert all(
        row["held_out"] == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in actual.items()
    )
    held_out = [
        actual[row["doc_id"]] | row
        for row in corpus.rows("labels")
        if assign_fold(row["doc_id"], 3) == 1
    ]
    assert np.mean([row["toxic"] for row in held_out if row["predicted"]]) >= 0.98
    assert (
        np.mean(
            [row["predicted"] for row in held_out if row["toxic"] and row["quality"]]
        )
        >= 0.98
    )
    # Low-quality documents that only repeat a fragment keep their label even if no abusive text remains to detect.
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) >= 0.99
