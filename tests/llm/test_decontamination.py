"""Tests for benchmark decontamination. All benchmark items are synthetic.

Verbatim copies and variants with substituted values must match; superficially similar text must not.
"""

import random
import re

import pytest

from milepost.llm import decontamination
from milepost.llm.scanning import BLOCK_CHARS, batch_text_chunks
from milepost.llm.templates import Lexicon, Templates
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

QUESTION_TEMPLATE = (
    "{a} rides {x} {unit} to visit {b} and brings {his} {y} ripe apples. Later {b} rides the same {z} {unit} back "
    "with {c}. How many apples are left if they eat half?"
)
ORIGINAL_VALUES = dict(
    a="Tom", b="Mary", c="Tom", x="12", y="7", z="12", unit="miles", his="his"
)
CHANGED_VALUES = dict(
    a="Aiko", b="Lars", c="Aiko", x="3.5", y="forty", z="3.5", unit="km", his="her"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)),
    (2, "which river runs through the old town?"),
    (3, "yes indeed"),
    (4, "sum of 1 2 3 4 5 6 7 8 9 10 11"),
    (5, "下面哪一个城市位于长江的入海口附近"),
    (6, None),
    (7, ""),
    (8, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)),
    (None, "this item of the benchmark has lost its id somewhere"),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        documents(spark, BENCHMARK_ITEMS * 2).withColumnRenamed("doc_id", "item_id")
    )


def test_flags_only_copies_and_consistent_variants(spark, benchmark):
    cases = {
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES): (True, 1, 0),
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
        .upper()
        .replace(" ", " | "): (True, 1, 0),
        QUESTION_TEMPLATE.format(**CHANGED_VALUES): (True, 1, 5),
        QUESTION_TEMPLATE.format(**CHANGED_VALUES | {"y": "3.5"}): (True, 1, 5),
        QUESTION_TEMPLATE.format(
            **ORIGINAL_VALUES | {"x": "9", "y": "2", "z": "9"}
        ).lower(): (True, 1, 2),
        QUESTION_TEMPLATE.format(**CHANGED_VALUES | {"z": "8"}): (False, None, 0),
        QUESTION_TEMPLATE.format(**CHANGED_VALUES | {"c": "Omar"}): (False, None, 0),
        QUESTION_TEMPLATE.format(**CHANGED_VALUES | {"b": "Aiko"}): (False, None, 0),
        "Which river runs through the old town": (True, 2, 0),
        "which river runs through the old city": (False, None, 0),
        "yes indeed": (False, None, 0),
        "sum of 1 2 3 4 5 6 7 8 9 10 11": (True, 4, 0),
        "sum of 21 22 23 24 25 26 27 28 29 30 31": (False, None, 0),
        "问下面哪一个城市位于长江的入海口附近呢": (True, 5, 0),
        BENCHMARK_ITEMS[-1][1]: (True, None, 0),
    }
    texts = [
        *(
            f"{generate_text(n, 20)} {text} {generate_text(-n, 20)}"
            for n, text in enumerate(cases)
        ),
        "Yes, indeed!",
    ]
    flags = decontamination.flag_contaminated(
        documents(spark, enumerate(texts)), benchmark
    )
    actual = [
        tuple(row[1:])
        for row in rows(flags, "doc_id", "contaminated", "item_id", "n_changed")
    ]
    assert actual == [*cases.values(), (True, 3, 0)]


def test_unchanged_slots_count_toward_matching_their_own_item(spark):
    items = [
        "Sara ran 5 miles in 40 minutes on Monday",
        "What is 20 percent of 350?",
        "What is 7 grams of 90?",
        "sum of 1 2 3 4 5 6 7 8 9 10 11",
    ]
    cases = {
        "Sara ran 6 miles in 40 minutes on Monday": (0, 1),
        "Omar ran 6 miles in 45 minutes on Friday": (0, 4),
        "Omar ran 6 km in 2 hours on Friday": (None, 0),
        "What is 15 percent of 240?": (1, 2),
        "What is 8 grams of 95?": (2, 2),
        "What is 20 grams of 90?": (2, 1),
        "sum of 1 2 3 4 50 6 7 8 9 10 11": (3, 1),
        "sum of 21 22 3 4 25 26 27 28 29 30 31": (None, 0),
    }
    benchmark = documents(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs = documents(
        spark,
        (
            (n, f"{generate_text(n, 20)} {text} {generate_text(-n, 20)}")
            for n, text in enumerate(cases)
        ),
    )
    actual = rows(
        decontamination.flag_contaminated(docs, benchmark),
        "doc_id",
        "item_id",
        "n_changed",
        "n_passages",
    )
    assert actual == [
        (n, item_id, n_changed, int(item_id is not None))
        for n, (item_id, n_changed) in enumerate(cases.values())
    ]


def test_number_fills_one_slot_regardless_of_format(spark):
    question = "add {} cups to the {} cups in the bowl"
    numbers = [
        "3/4",
        "10:30",
        "1,250.75",
        "twenty-five",
        "3 million",
        "Two Hundred Forty Six",
    ]
    unequal_pairs = [
        ("twenty-five", "twenty-six"),
        ("two hundred five", "five hundred two"),
        ("1/2", "1/3"),
    ]
    texts = [
        question.format(*pair)
        for pair in [
            *zip(numbers, numbers),
            ("twenty five", "twenty-five"),
            *unequal_pairs,
        ]
    ]
    benchmark = documents(spark, [(1, question.format(2, 2))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    matches = decontamination.find_benchmark_passages(
        documents(spark, enumerate(texts)), benchmark
    )
    assert rows(matches, "doc_id", "end", "n_changed") == [
        (n, len(texts[n]), 1) for n in range(len(numbers) + 1)
    ]


def test_number_token_does_not_span_documents():
    (chunks,) = batch_text_chunks(
        ["take twenty", "five or sixty six", ""], re.compile(" ")
    )
    assert Templates(chunks, Lexicon()).tokens.bounds.tolist() == [0, 2, 5, 5]


def test_finds_short_item_with_long_numbers_across_chunk_boundary(spark):
    item = "is 1,000,000.5 above 2,000,000.5 or below 3,000,000.5 today"
    benchmark = documents(spark, [(1, item)]).withColumnRenamed("doc_id", "item_id")
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text(1, 40_000)[: BLOCK_CHARS - 2]} {item} {generate_text(2, 200)}",
            )
        ],
    )
    assert rows(
        decontamination.find_benchmark_passages(docs, benchmark), "start", "n_tokens"
    ) == [(BLOCK_CHARS - 1, 8)]


def test_passage_offsets_are_correct_across_chunk_boundary(spark, benchmark):
    passage = QUESTION_TEMPLATE.format(**CHANGED_VALUES)
    filler = f"🚗 {generate_text(1, 40_000)}"[:BLOCK_CHARS]
    text = f"{filler} {filler[1:-70]} {passage} {filler}"
    (match,) = decontamination.find_benchmark_passages(
        documents(spark, [(1, text)]), benchmark
    ).collect()
    assert text[match.start : match.end] == passage.rstrip("?")


def test_verbatim_overlap_matches_brute_force_without_broadcast(spark, no_broadcasts):
    rng = random.Random(8)
    items, texts = (
        [rng.choices(["ba", "ko", "ri"], k=size) for _ in range(n)]
        for size, n in ((20, 50), (70, 300))
    )
    item_ngrams = {
        tuple(item[i : i + 10]) for item in items for i in range(len(item) - 9)
    }
    expected = [
        (n,)
        for n, text in enumerate(texts)
        if all(tuple(text[i : i + 10]) not in item_ngrams for i in range(70))
    ]
    benchmark = documents(spark, enumerate(map(" ".join, items))).withColumnRenamed(
        "doc_id", "item_id"
    )
    clean_docs = decontamination.drop_contaminated(
        documents(spark, enumerate(map(" ".join, texts))), benchmark
    )
    assert 50 < len(expected) < 250 and rows(clean_docs, "doc_id") == expected


def test_shared_passage_yields_one_row_per_document(spark):
    instruction = (
        "choose the best answer from among all the options that are given below"
    )
    items = [(n, f"{n}{'x' * n} {instruction}") for n in range(1, 99)]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, ((n, instruction) for n, _ in items))
    assert rows(
        decontamination.find_benchmark_passages(docs, benchmark), "item_id"
    ) == [(1,)] * len(items)


def test_edge_case_rows_are_evaluated_independently(spark, benchmark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows(BENCHMARK_ITEMS[0][1]))
    )
    expected = [row for row in rows(docs) if row[1] != BENCHMARK_ITEMS[0][1]]
    assert rows(decontamination.drop_contaminated(docs, benchmark)) == expected
    assert (
        rows(decontamination.flag_contaminated(docs, benchmark), "contaminated")
        == [(False,)] * 7 + [(True,)] * 4
    )


def test_empty_tables(spark, benchmark):
    assert decontamination.flag_contaminated(documents(spark, []), benchmark).isEmpty()
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a"), (2, None)]), benchmark.limit(0)
        ).count()
        == 2
    )
