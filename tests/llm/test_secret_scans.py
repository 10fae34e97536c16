"""Tests for secret detection rules, the classifier and redaction. All credentials here are random or fake."""

import base64
import hashlib
import random
import re
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import length, regexp_replace

from milepost.llm import queries, secret_scans
from milepost.llm.secret_network import CharacterNetwork, Finding, encode_window
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find secret spans using a simple reference implementation of the regex rules."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    candidates = [
        f'token = "{rng.randbytes(20).hex()}"' if n % 2 else str(rng.getrandbits(56))
        for n in range(200)
    ]
    docs = documents(
        spark,
        (
            (n, f"{generate_text(n, 9)} {candidate} {generate_text(-n, 9)}")
            for n, candidate in enumerate(candidates)
        ),
    )
    return secret_scans.train_secret_model(secret_scans.label_findings(docs))


def test_detects_keys_not_covered_by_rules_and_ignores_benign_strings(model):
    rng = random.Random(6)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(18, 90))).decode()
        for _ in range(300)
    ]
    benign_strings = [
        "www.riverside-hotel.example.org",
        "2031-04-17/2031-05-02",
        "MaximumRetryCountExceeded",
        "usr/share/fonts/truetype",
        "state-of-the-art-methods",
        "4000123412341234",
        "CONNECTION_TIMEOUT_SECONDS",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    texts = [
        f"{generate_text(n, 5)} {candidate} {generate_text(-n, 5)}"
        for n, candidate in enumerate(keys + benign_strings)
    ]
    detected = [bool(spans) for spans in model.find(texts)]
    assert np.mean(detected[: len(keys)]) > 0.95 and not any(detected[len(keys) :])
    assert model.recall >= 0.98


@pytest.mark.parametrize(
    "cue, key",
    # These credentials are made up for the test.
    [
        ("Bearer ", "qzkxwvjhtmplrdsg"),
        ("", "xqjzvkwpfhgtmcbdlrnzkq"),
        ("", "JBSWYDPEHPKXPXQZMFRGGZDF"),
        ("pwd: ", "Xk29fjQ8zL1m"),
        ("Authorization: Bearer ", "q7Zx2Kp9"),
    ],
)
def test_detects_alphabetic_keys_and_short_keys_after_keyword(model, cue, key):
    text = f"{generate_text(1, 5)} {cue}{key} {generate_text(2, 5)}"
    assert [text[start:end] for _, start, end, _ in model.find([text])[0]] == [key]


def test_ignores_long_words_and_ordinary_words_after_keyword(model):
    phrases = [
        "internationalization",
        "RESPONSIBILITIES",
        "the key question",
        "a secret garden",
        "Bearer tokens",
    ]
    assert not any(
        model.find(
            [
                f"{generate_text(1, 5)} {phrase} {generate_text(2, 5)}"
                for phrase in phrases
            ]
        )
    )


def test_alphabetic_string_after_keyword_is_not_labelled_benign(spark):
    # This credential is made up for the test.
    findings = secret_scans.label_findings(
        documents(spark, [(1, "Bearer qzkxwvjhtmplrdsg for internationalization")])
    )
    assert rows(findings, "value", "label") == [
        ("internationalization", 0),
        ("qzkxwvjhtmplrdsg", None),
    ]


def test_digest_classification_depends_on_context(model):
    digest = "7F3A91C05BE2D846AA10"
    key_score, checksum_score = model.probabilities(
        [Finding(prefix, digest, " ") for prefix in ("ba key = ", "ba checksum ")]
    )
    assert checksum_score < model.threshold < key_score


def test_backpropagation_matches_finite_differences(model):
    network = CharacterNetwork(
        *(values.astype(float) / 4 for values in astuple(model.network))
    )
    findings = [Finding("a key: ", "x7Qp2", "."), Finding("é", "plain_name", "")]
    labels = np.array([0, 1])

    def compute_loss(candidate):
        return np.logaddexp(0, candidate.logits(findings) * (1 - 2 * labels)).mean()

    gradients = network.gradients(
        np.array([encode_window(*finding) for finding in findings]), labels
    )
    for index, gradient in enumerate(gradients):
        params = list(astuple(network))
        perturbation = np.random.default_rng(index).normal(0, 1e-7, params[index].shape)
        params[index] += perturbation
        assert compute_loss(CharacterNetwork(*params)) - compute_loss(
            network
        ) == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_calibration_recovers_true_probabilities_and_lowers_threshold_for_recall(model):
    logits = np.repeat(np.linspace(-12, 12, 97), 2)
    labels = np.tile([0.0, 1.0], 97)
    probabilities = 1 / (1 + np.exp(1 - logits / 2))
    counts = 1000 * np.where(labels == 1, probabilities, 1 - probabilities)
    low_recall_model, high_recall_model = (
        secret_scans.calibrate(model.network, logits, labels, counts, min_recall=r)
        for r in (0.5, 0.99)
    )
    assert (low_recall_model.slope, low_recall_model.intercept) == pytest.approx(
        (0.5, -1), abs=0.01
    )
    assert (
        high_recall_model.threshold < low_recall_model.threshold == 0.5
        and high_recall_model.recall >= 0.99
    )


def test_secret_report_matches_reference_rules(spark, tmp_path):
    keywords = [
        "Token",
        "API_KEY",
        "apikey",
        "pa\N{LATIN SMALL LETTER LONG S}sword",
        "to\N{KELVIN SIGN}en",
    ]
    fragments = [
        *keywords,
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "AKIA",
        "Z9" * 4,
        "0af" * 4,
        "🚗",
    ]
    rng = random.Random(7)
    texts = [
        None,
        "",
        "token=token =abcdefg",
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for (_, *counts, digest, spans), text in zip(
        rows(queries.secret_report(spark, str(tmp_path))), texts, strict=True
    ):
        expected = [
            ":".join(map(str, span)) for span in find_reference_spans(text or "")
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("learned")
        ] == expected


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # This credential is made up for the test.
    documents(spark, [(1, f"é🚗 Token = '{'0a1b' * 6}'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:3:36,hex:12:36"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert rows(queries.secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_redaction_masks_all_secrets_and_preserves_other_content(spark, model):
    input_rows = [
        (1, f"{generate_text(1, 100_000)} {'0a1b' * 50_000}"),
        *make_edge_case_rows(f"é🚗 token='{'0a1b' * 8}' end"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_df = docs.withColumn(
        "text", regexp_replace("text", "0a1b[0a1b]+", "[SECRET]")
    )
    redacted_df = secret_scans.redact_secrets(docs, model)
    assert redacted_df.dtypes == docs.dtypes and rows(redacted_df) == rows(
        expected_df.withColumn("n_chars", length("text"))
    )
    assert (
        secret_scans.find_secrets(redacted_df, model)
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_trains_model_on_corpus_without_findings(spark):
    model = secret_scans.train_secret_model(
        secret_scans.label_findings(documents(spark, []))
    )
    assert model.recall is None and model.find(["use q8ZtR2mXv91LpKd7WnB4ya here"])[0]
