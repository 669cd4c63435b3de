"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, create_documents_df, generate_text, words
from tickerloom.llm import queries
from tickerloom.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    drop_contaminated,
    build_item_windows,
    find_shared_windows,
)

TEMPLATE = (
    "{a} buys {n} {unit} of flour and gives {m} {unit} to {b}. Then {b} returns {k} {unit} to {c}. "
    "How much flour does {d} keep after {h} hours?"
)
QUESTION = TEMPLATE.format(
    a="Tom", b="Anna", c="Tom", d="Tom", n=12, m=5, k=2, h=3, unit="kg"
)
OTHER_VALUES = {"n": "1,250.5", "m": "twenty-one", "k": 7, "h": 9, "unit": "pounds"}
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, generate_text(2, 200)),
    (3, "who painted the old harbour wall"),
]
BENCHMARK_ITEMS += [(4, "yes or no"), (5, None), (6, "")]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def wrap_in_filler_text(passage: str) -> str:
    return f"{generate_text(10, 30)}. {passage} {generate_text(11, 30)}"


def test_detects_verbatim_reformatted_reparameterised_and_partial_items(spark):
    same_person_slots = dict.fromkeys("acd", "Mary Jane")
    texts = {
        1: wrap_in_filler_text(QUESTION),
        2: wrap_in_filler_text(QUESTION.upper().replace(" ", " |\n")),
        3: wrap_in_filler_text(
            TEMPLATE.format(**same_person_slots, b="Émile", **OTHER_VALUES)
        ),
        4: generate_text(12, 200_000) + " " + " ".join(words(2, 200)[50:70]),
        5: wrap_in_filler_text("Who painted the old harbour wall?"),
        # Inconsistent slot mappings: one name maps to three (doc 6), and two names map to one (doc 7).
        6: wrap_in_filler_text(
            TEMPLATE.format(a="Mary", b="Émile", c="Kim", d="Lee", **OTHER_VALUES)
        ),
        7: wrap_in_filler_text(
            TEMPLATE.format(**same_person_slots, b="Mary Jane", **OTHER_VALUES)
        ),
        8: wrap_in_filler_text("yes or no " + " ".join(words(2, 9))),
        9: "who painted the",
        10: "old harbour wall",
    }
    matches = collect_by_id(
        find_benchmark_matches(
            create_documents_df(spark, texts.items()).coalesce(1),
            create_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        )
    )
    actual = {
        doc_id: (row["item_id"], row["reparameterised"])
        for doc_id, row in matches.items()
    }
    assert actual == {
        1: (1, False),
        2: (1, False),
        3: (1, True),
        4: (2, False),
        5: (3, False),
    }
    assert texts[1][matches[1]["start"] : matches[1]["end"]] == QUESTION.rstrip("?")
    assert (matches[4]["matched_words"], matches[4]["item_words"]) == (20, 200)


def test_detects_slot_heavy_items_but_ignores_slot_only_overlap(spark):
    items = [
        (
            1,
            "Tom runs 5 miles in 40 minutes. Anna runs 3 miles in 30 minutes. Who is faster?",
        ),
        (
            2,
            "Tom: 5 miles, 40 minutes. Anna: 3 miles, 30 minutes. Kim: 2 miles, 10 minutes. Who is fastest?",
        ),
    ]
    texts = {
        1: wrap_in_filler_text(
            "Lee runs 8 km in 2 hours. Mary Jane runs 12 km in 3 hours. Who is faster?"
        ),
        2: wrap_in_filler_text(
            "Lee runs 8 km in 2 hours. Lee runs 12 km in 3 hours. Who is faster?"
        ),
        3: wrap_in_filler_text(
            "Flour: 7 kg, 9 euros. Sugar: 4 kg, 6 euros. Salt: 1 kg, 2 euros."
        ),
    }
    docs = create_documents_df(spark, texts.items())
    matches = find_benchmark_matches(docs, create_benchmark_df(spark, items)).collect()
    assert [
        (row.doc_id, row.item_id, row.matched_words, row.reparameterised)
        for row in matches
    ] == [(1, 1, 17, True)]
    assert set(
        collect_by_id(drop_contaminated(docs, create_benchmark_df(spark, items)))
    ) == {2, 3}


def test_allows_plural_number_and_pronoun_changes_and_requires_full_sentence_for_short_items(
    spark,
):
    tank_template = "A tank holds {} and a pump adds {} each minute. When is it full?"
    pens_template = "{} buys {} pens for {} each. Sum?"
    gift_template = "{} has 9 apples. {} gives {} to {}. How many are left?"
    short_item = "Define photosynthetic quantum yield"
    items = [
        tank_template.format("40 litres", "5 litres"),
        pens_template.format("Tom", 3, "3 dollars"),
    ]
    items += [gift_template.format("Tom", "He", 5, "his sister"), short_item]
    contaminated = [
        wrap_in_filler_text(tank_template.format("70 gallons", "1 gallon")),
        wrap_in_filler_text(pens_template.format("Lee", 4, "6 dollars")),
    ]
    contaminated += [
        wrap_in_filler_text(gift_template.format("Mary", "She", 7, "her brother")),
        short_item,
        wrap_in_filler_text(f"{short_item}!"),
        f"a\n{short_item}\nb",
    ]
    clean = [
        wrap_in_filler_text(tank_template.format("70 gallons", "1 mile")),
        wrap_in_filler_text(short_item),
        f"we {short_item.lower()}.",
    ]
    matches = collect_by_id(
        find_benchmark_matches(
            create_documents_df(spark, enumerate(contaminated + clean)),
            create_benchmark_df(spark, enumerate(items)),
        )
    )
    assert {doc_id: row["item_id"] for doc_id, row in matches.items()} == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        5: 3,
    }


def test_numeric_tables_match_only_items_with_shared_words(spark):
    def generate_quantities(count: int) -> str:
        return " ".join(f"{number} kg" for number in range(count, 2 * count))

    benchmark_df = create_benchmark_df(
        spark,
        [
            (item_id, f"{generate_text(item_id, 6)} {generate_quantities(20)}")
            for item_id in range(50)
        ],
    )
    numeric_rows = [
        (doc_id, f"weights {generate_quantities(250)}") for doc_id in range(20)
    ]
    docs = create_documents_df(
        spark,
        [*numeric_rows, (99, f"{generate_text(7, 6)} {generate_quantities(250)}")],
    )
    candidates = (
        find_shared_windows(docs, build_item_windows(benchmark_df))
        .select("id", "item_id")
        .collect()
    )
    assert set(candidates) == {(99, 7)} and len(candidates) < 2 * 46
    assert [
        (row.doc_id, row.matched_words)
        for row in find_benchmark_matches(docs, benchmark_df).collect()
    ] == [(99, 46)]


def _find_aligned_positions(
    item_tokens: list[tuple], doc_tokens: list[tuple]
) -> set[int]:
    """Return the item positions covered by a consistent alignment at any offset. Tokens are (type, value) pairs."""
    covered = set()
    for offset in range(-len(item_tokens), len(doc_tokens)):
        positions = set()
        for start in range(
            max(0, -offset), min(len(item_tokens), len(doc_tokens) - offset) - 7
        ):
            if all(
                item_tokens[pos][0] == doc_tokens[pos + offset][0]
                for pos in range(start, start + 8)
            ):
                positions.update(range(start, start + 8))
        bindings = {
            (item_tokens[pos], doc_tokens[pos + offset])
            for pos in positions
            if item_tokens[pos][0] in ("NAME", "UNIT")
        }
        names = [
            doc_token for item_token, doc_token in bindings if item_token[0] == "NAME"
        ]
        has_enough_literals = (
            sum(item_tokens[pos][0].islower() for pos in positions) >= 4
        )
        if (
            has_enough_literals
            and len(dict(bindings)) == len(bindings)
            and len(set(names)) == len(names)
        ):
            covered |= positions
    return covered


def test_matches_reference_aligner_on_random_slot_and_word_mutations(spark):
    rng = random.Random(3)
    slot_values = {
        "NAME": ["Tom", "Anna", "Lee", "Kim"],
        "UNIT": ["kg", "miles", "euros"],
        "NUMBER": ["3", "40", "seven"],
    }

    def generate_item(seed: int) -> list[tuple]:
        slot_types = [
            rng.choice([*slot_values, None, None]) for _ in range(rng.randint(9, 16))
        ]
        slots = [
            [(slot_type, rng.choice(slot_values[slot_type]))] if slot_type else []
            for slot_type in slot_types
        ]
        return [
            token
            for word, slot in zip(words(seed, 20), slots)
            for token in [(f"q{word}",) * 2, *slot]
        ]

    def mutate_item(item_tokens: list[tuple]) -> list[tuple]:
        substitutions = {
            old: new
            for values in slot_values.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        tokens = [
            (token_type, substitutions.get(value, value))
            for token_type, value in item_tokens
        ]
        for pos in rng.sample(range(len(item_tokens)), rng.randint(0, 2)):
            token_type = item_tokens[pos][0]
            tokens[pos] = (
                (token_type, rng.choice(slot_values[token_type]))
                if token_type in slot_values
                else ("other",) * 2
            )
        return [("lead",) * 2] * rng.randint(1, 3) + tokens[rng.choice([0, 0, 5]) :]

    def to_literal_tokens(tokens: list[tuple]) -> list[tuple]:
        return [(f"word {value.lower()}", value) for _, value in tokens]

    items = [generate_item(seed) for seed in range(30)]
    expected = {}
    mutated_items = [mutate_item(items[doc_id % 30]) for doc_id in range(300)]
    for doc_id, doc_tokens in enumerate(mutated_items):
        item_tokens = items[doc_id % 30]
        covered = _find_aligned_positions(
            item_tokens, doc_tokens
        ) | _find_aligned_positions(
            to_literal_tokens(item_tokens), to_literal_tokens(doc_tokens)
        )
        expected |= (
            {doc_id: len(covered)}
            if len(covered) >= min(13, 0.6 * len(item_tokens))
            else {}
        )
    doc_rows, item_rows = (
        enumerate(" ".join(value for _, value in tokens) for tokens in token_lists)
        for token_lists in (mutated_items, items)
    )
    matches = collect_by_id(
        find_benchmark_matches(
            create_documents_df(spark, doc_rows), create_benchmark_df(spark, item_rows)
        )
    )
    assert (
        100 < len(expected) < 250
        and {doc_id: row["matched_words"] for doc_id, row in matches.items()}
        == expected
    )


def test_handles_duplicates_nulls_empty_text_and_column_collisions(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (None, QUESTION),
        (4, "clean"),
        (4, "clean"),
    ]
    docs = create_documents_df(spark, rows, ["item_id", "contaminated", "window"])
    colliding_columns = dict.fromkeys(["doc_id", "id", "window"], F.lit("extra"))
    actual = flag_contamination(
        docs,
        create_benchmark_df(spark, [*BENCHMARK_ITEMS, (None, QUESTION)]).withColumns(
            colliding_columns
        ),
    ).collect()
    expected = [
        (0, True, 2),
        (1, True, 2),
        (1, True, 2),
        (2, False, 0),
        (3, False, 0),
        (4, False, 0),
        (4, False, 0),
    ]
    assert (
        sorted((row.doc_id or 0, row.contaminated, row.n_items) for row in actual)
        == expected
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 4, 4]


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_with_13_gram_overlap(spark, corpus):
    def extract_ngrams(text: str) -> set:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in corpus.rows("benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in corpus.rows("documents")
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, corpus.folder))
    assert (
        any(expected.values())
        and {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    )
