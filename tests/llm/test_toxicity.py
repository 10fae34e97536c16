"""Tests for sentence-level toxicity scores learned from document labels. The insults are made-up words."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col

from milepost.llm import queries, scanning, toxicity
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, table

INSULTS = ("grawlix", "zorgwit", "fnyrp")


def text_of(number: int) -> str:
    """Generate a text that contains one toxic sentence if `number` is a multiple of four."""
    middle_sentence = (
        f"{generate_text(-number, 3).replace('.', '')} {INSULTS[number % 3]}"
        if number % 4 == 0
        else "ba"
    )
    return f"{generate_text(number, 60)}. {middle_sentence}! {generate_text(number + 0.5, 60)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*((n, text_of(n)) for n in range(400)), *make_edge_case_rows("ba ko")]
    )
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (-99, 1),
        (-1, 0),
    ]
    labels = table(spark, label_rows, "doc_id bigint, toxic int")
    return toxicity.train_toxicity_model(with_conflicting_columns(docs), labels)


def test_classifies_unseen_documents_and_locates_toxic_sentences(model):
    texts = [text_of(n) for n in range(1000, 1400)]
    result = model.scan(texts)
    assert (
        (result["toxicity"] >= toxicity.THRESHOLD) == (np.arange(400) % 4 == 0)
    ).all()
    for text, toxic_spans in zip(texts[::4], result["offending_sentences"][::4]):
        ((start, end, _),) = toxic_spans
        assert text[start:end].endswith(INSULTS) and len(text[start:end].split()) == 4


def test_document_score_is_noisy_or_of_sentence_scores(model):
    sentences = ["ba grawlix", "ko zorgw", "ri mu"]
    *sentence_scores, document_score = model.scan([*sentences, ".\n".join(sentences)])[
        "toxicity"
    ]
    assert document_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def test_insult_seen_only_with_other_insults_is_toxic_in_isolation():
    texts = [
        text_of(n)
        + f". {generate_text(-n, 2)} quomp {generate_text(n, 2)}" * (n % 12 == 0)
        for n in range(400)
    ]
    model = toxicity.fit_toxicity_model(texts, np.arange(400) % 4 == 0, 0.25)
    assert (model.scan(["ba quomp", *INSULTS])["toxicity"] > toxicity.THRESHOLD).all()


def test_learns_all_frequent_insults_from_few_toxic_documents():
    insults = [f"{first}{second}x" for first in "pqz" for second in "fgh"]

    def generate_toxic_text(number: int) -> str:
        sampled_insults = np.random.default_rng(number).choice(
            insults, 5, replace=False
        )
        return ". ".join(
            f"{generate_text((number, insult), 12)} {insult}"
            for insult in sampled_insults
        )

    texts = [
        generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 65)
        for n in range(250)
    ]
    model = toxicity.fit_toxicity_model(texts, np.arange(250) % 10 == 0, 0.1)
    *toxic_scores, clean_score = model.scan([*insults, generate_text(-1, 500)])[
        "toxicity"
    ]
    assert clean_score < toxicity.THRESHOLD < min(toxic_scores)


def test_scans_large_text_without_sentence_boundaries_in_bounded_memory(model):
    text = generate_text(1, 2000).replace(".", "") * 200 + " grawlix"
    tracemalloc.start()
    try:
        (score,), (_, peak_bytes) = (
            model.scan([text])["toxicity"],
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert score > toxicity.THRESHOLD and peak_bytes < 200 * scanning.BLOCK_CHARS


def test_long_text_is_toxic_only_with_trailing_insult(model):
    clean_score, toxic_score = model.scan(
        [generate_text(1, 100_000), generate_text(1, 100_000) + " GRAWLIX"]
    )["toxicity"]
    assert clean_score < toxicity.THRESHOLD < toxic_score


def test_scan_results_are_independent_of_block_size(model, monkeypatch):
    texts = ["", " ".join(map(text_of, range(9))), text_of(4)]
    expected = model.scan(texts)
    monkeypatch.setattr(scanning, "BLOCK_CHARS", 40)
    assert model.scan(texts) == expected | {
        "toxicity": pytest.approx(expected["toxicity"])
    }


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows("ba zorgwit")))
    scores = dict(rows(toxicity.score_toxicity(docs, model), "text", "toxicity"))
    assert scores[None] == scores[""] == 0 and scores["ba zorgwit"] > 0.3
    assert rows(toxicity.drop_toxic(docs, model)) == rows(
        docs.where(~col("text").eqNullSafe("ba zorgwit"))
    )
    assert toxicity.drop_toxic(documents(spark, []), model).isEmpty()


def test_predicts_non_toxic_without_positive_examples_or_predictive_words(spark):
    empty_corpus_model = toxicity.train_toxicity_model(
        documents(spark, []), table(spark, [(1, 1)], "doc_id bigint, toxic int")
    )
    no_signal_model = toxicity.fit_toxicity_model(
        ["ba ko", "", "ko ba"], np.array([True, True, False]), 0.5
    )
    assert all(
        model.scan([generate_text(1, 500)])["toxicity"][0] < 0.01
        for model in (empty_corpus_model, no_signal_model)
    )


def test_recall_and_false_positive_rate_on_held_out_sample_data(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    predictions = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        predictions.predicted[predictions.toxic == 1].mean() > 0.92
        and predictions.predicted[predictions.toxic == 0].mean() < 0.01
    )
