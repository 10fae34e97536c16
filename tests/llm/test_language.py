"""Tests for held-out accuracy and calibration of language identification, on synthetic languages and sample data."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milepost.llm import language, queries, scanning
from milepost.llm.training import SampleBound, balanced_sample, count_labels
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

# The first two languages share most of their syllables, so their short texts are inherently ambiguous.
SYLLABLES = {
    "aa": "ba ko ri mu te sa".split(),
    "bb": "ba ko ri mu zé fo".split(),
    "cc": "да ни ло ве".split(),
}


@pytest.fixture(scope="module")
def model():
    examples = [
        (lang, generate_text((lang, n), 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    return language.fit_language_model(examples, dict.fromkeys(SYLLABLES, 1))


def evaluate_model(model, n_words):
    labels = [lang for lang in SYLLABLES for _ in range(300)]
    result = model.scan(
        [generate_text(n, n_words, SYLLABLES[lang]) for n, lang in enumerate(labels)]
    )
    return np.equal(result["language"], labels), result["confidence"]


def test_identifies_long_texts_with_high_confidence(model):
    is_correct, confidence = evaluate_model(model, 60)
    assert is_correct.all() and confidence.min() > 0.9


def test_single_word_confidence_is_calibrated(model):
    is_correct, confidence = evaluate_model(model, 1)
    assert is_correct.mean() < 0.95
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[confidence >= 0.9].mean() > 0.95


def test_chunking_does_not_change_logits(model, monkeypatch):
    texts = ["ba", generate_text(1, 500, SYLLABLES["bb"]), "", generate_text(2, 90)]
    unchunked = model.logits(texts)
    monkeypatch.setattr(scanning, "BLOCK_CHARS", 40)
    for actual, expected in zip(model.logits(texts), unchunked):
        np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_rejects_edge_case_rows_and_unknown_scripts(spark, model):
    input_rows = [
        (1, "事故 " * 50),
        (2, generate_text(1, 300_000, SYLLABLES["bb"])),
        *make_edge_case_rows(generate_text(2, 30, SYLLABLES["cc"])),
    ]
    result = language.identify_languages(
        with_conflicting_columns(documents(spark, input_rows)), model
    )
    results_by_text = {
        text: rest
        for text, *rest in rows(result, "text", "language", "rejected", "label")
    }
    assert result.count() == len(input_rows)
    assert all(
        results_by_text[text] == ["und", True, "mine"]
        for text in (None, "", " \t\n", "12 + 30 = 42")
    )
    unknown_script, very_long, duplicated = (
        results_by_text[input_rows[i][1]] for i in (0, 1, -1)
    )
    assert (
        unknown_script[1]
        and very_long[:2] == ["bb", False]
        and duplicated[:2] == ["cc", False]
    )


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_training_without_labels_or_on_one_language(spark, lang, expected):
    docs = documents(spark, make_edge_case_rows("some words")).withColumn(
        "lang", lit(lang)
    )
    model = language.train_language_model(with_conflicting_columns(docs))
    assert model.scan(["other words"])["language"] == [expected]
    assert language.identify_languages(documents(spark, []), model).isEmpty()


def test_balanced_sample_respects_bounds_and_keeps_rare_labels(spark):
    labeled_df = spark.range(5000).selectExpr(
        "id", "if(id < 7, 'rare', 'usual') AS label", "10 AS n_chars"
    )
    for bound, n_majority in (
        (SampleBound(rows=100, chars=10**6), 50),
        (SampleBound(rows=100, chars=400), 20),
    ):
        sample = balanced_sample(
            labeled_df, count_labels(labeled_df), bound, key=["id"]
        )
        assert rows(sample.groupBy("label").count()) == [
            ("rare", 7),
            ("usual", n_majority),
        ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        queries.predicted_languages(spark, sample_dir)
        .join(ground_truth, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        len(predictions) > 200
        and (predictions.lang == predictions.lang_pred).mean() > 0.98
    )
