"""Secret detection using regex rules for known formats and a character-level CNN for all other candidates.

A candidate is a run of characters typical of keys: at least 16 anywhere, or at least 6 after a credential keyword.
The network's logits are calibrated on all held-out findings with Platt scaling (Platt, 1999), and the threshold is
lowered until it meets the required recall on those findings.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from milepost.llm.scanning import scan_as_struct, temp_column_name, with_scan_columns
from milepost.llm.secret_network import (
    CONTEXT_CHARS,
    CharacterNetwork,
    Finding,
    fit_network,
)
from milepost.llm.secret_variants import generate_variants
from milepost.llm.training import SampleBound, balanced_sample, count_labels, sigmoid
from milepost.sources.workspace import materialize

LEARNED = "learned"
MASK = "[SECRET]"
TRAINING_BOUND = SampleBound(rows=2000, chars=1_000_000)

_MIN_TRAINING_VARIANTS = 4000
_MIN_CALIBRATION_VARIANTS = 500
_FINDING_BATCH_SIZE = 1024
_LOGIT_STEP = 0.05


class Rule(NamedTuple):
    """A regex whose last group (or full match, if it has none) is a secret when at least `min_chars` long."""

    pattern: re.Pattern
    min_chars: int


# Formats that are always treated as secrets. Their order breaks ties between spans with the same start offset.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": Rule(re.compile(_ASSIGNMENT, re.ASCII), 6),
    "access": Rule(re.compile(r"AKIA[A-Z0-9]{16,}"), 20),
    "hex": Rule(re.compile(r"[0-9a-f]{24,}"), 24),
}
_CANDIDATE = Rule(
    re.compile(r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_]={0,2}"), 16
)
_CUE = re.compile(
    r"(?i)(?:auth|authorization|bearer|credentials?|key|pass(?:word|wd|phrase)|pwd|secret|token)"
    r"""["']?(?:[ \t]*[:=][ \t]*|[ \t]+(?:is:?[ \t]+)?)["']?""",
    re.ASCII,
)
_AFTER_CUE = re.compile(r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{4,}[A-Za-z0-9+/_]={0,2}")

# Matches delimited numbers, and words with separators or a numeric suffix, such as hostnames, paths and identifiers.
_BENIGN_PATTERN = r"^(?:[0-9./+-]++|[./_-]*+(?:(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[0-9]{1,4}+)(?:[./_-]++|$)){1,32}+)$"


class Span(NamedTuple):
    """The offsets of a value. `match_start` is the start of the full match, including an assignment's keyword."""

    kind: str
    start: int
    end: int
    match_start: int


@dataclass(frozen=True)
class SecretModel:
    """A calibrated classifier that flags a candidate when `sigmoid(slope * logit + intercept) >= threshold`.

    `recall` is measured on held-out secrets, and is None if there were none.
    """

    network: CharacterNetwork
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5
    recall: float | None = None

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(findings) + self.intercept)

    def find(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        """Return the secrets in each text as (kind, start, end, probability) tuples."""
        return [
            [secret[:-1] for secret in secrets] for secrets in self.find_matches(texts)
        ]

    def find_matches(
        self, texts: Sequence[str]
    ) -> list[list[tuple[str, int, int, float, int]]]:
        """Like `find`, but append the start offset of the full match to each tuple."""
        spans = [
            (text_idx, span)
            for text_idx, text_spans in enumerate(_candidate_spans(texts))
            for span in text_spans
        ]
        probabilities = self.probabilities(
            [_extract_finding(texts[text_idx], span) for text_idx, span in spans]
        )
        secrets = [[] for _ in texts]
        for (text_idx, span), probability in zip(spans, probabilities):
            if span.kind != LEARNED or probability >= self.threshold:
                secrets[text_idx].append(
                    (span.kind, span.start, span.end, probability, span.match_start)
                )
        return secrets


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `secrets` array with each secret's `kind`, `start`, `end` (code points, end exclusive) and `probability`.

    `RULES` matches are always reported, leftmost first and non-overlapping within a kind. A candidate not contained
    in one is reported as `LEARNED` if the model flags it. Spans are sorted by start offset, then by rule order. Null
    and empty texts have no secrets, and duplicate rows get the same result. `match_start` is the start of the full
    match: the keyword's offset for an assignment, and `start` otherwise.
    """
    secret_type = "struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>"
    return with_scan_columns(
        docs,
        lambda texts: {"secrets": model.find_matches(texts)},
        f"secrets array<{secret_type}>",
    )


def redact_secrets(docs: DataFrame, model: SecretModel, mask: str = MASK) -> DataFrame:
    """Replace each secret with `mask`, merging overlaps, and update `n_chars` if it is an int or bigint column.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """

    def redact(texts: Sequence[str]) -> dict[str, Sequence]:
        texts_with_spans = zip(texts, model.find(texts))
        return {
            "text": [
                _mask_secrets(text, spans, mask) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    redacted_col = temp_column_name()
    updates = {"text": coalesce(redacted_col, "text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(redacted_col), "n_chars")
    return (
        docs.withColumn(redacted_col, scan_as_struct(redact, "text string")["text"])
        .withColumns(updates)
        .drop(redacted_col)
    )


def label_findings(docs: DataFrame) -> DataFrame:
    """Extract every candidate as `before`, `value` and `after`, with a heuristic `label` for training or review.

    The label is 1 for rule matches, 0 for values that look like a number, hostname, path, identifier or word and do
    not follow a credential keyword, and null otherwise.
    """

    def scan(texts: Sequence[str]) -> dict[str, Sequence]:
        texts_with_spans = zip(texts, _candidate_spans(texts))
        return {
            "findings": [
                [(*_extract_finding(text, span), span.kind) for span in spans]
                for text, spans in texts_with_spans
            ]
        }

    findings = scan_as_struct(
        scan,
        "findings array<struct<before: string, value: string, after: string, kind: string>>",
    )
    is_benign = col("value").rlike(_BENIGN_PATTERN) & ~col("before").rlike(
        rf"{_CUE.pattern}\z"
    )
    label = when(col("kind") != LEARNED, 1).when(is_benign, 0)
    return (
        docs.select(findings["findings"].alias("findings"))
        .select(inline("findings"))
        .select(*Finding._fields, label.alias("label"))
    )


def train_secret_model(
    findings: DataFrame,
    sample_bound: SampleBound = TRAINING_BOUND,
    *,
    min_recall: float = 0.98,
    seed: int = 0,
) -> SecretModel:
    """Train a model on `label_findings` output, ignoring rows that lack a value or a 0/1 label.

    A quarter of the values are held out. The network is trained on a sample of the rest, capped by `sample_bound`,
    plus synthetic variants. Calibration and threshold selection use all held-out findings and their variants; the
    threshold is 0.5 unless `min_recall` requires a lower one. Findings are deduplicated. If there are none, the
    network is trained on synthetic variants only.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    labelled = findings.select(*Finding._fields, col("label").cast("int")).where(
        "label IN (0, 1) AND value != ''"
    )
    labelled = materialize(labelled.fillna("").distinct())
    is_held_out = pmod(xxhash64("value"), lit(4)) == 0

    train_df = labelled.where(~is_held_out).withColumn(
        "n_chars", length(concat(*Finding._fields))
    )
    sample = sorted(
        balanced_sample(
            train_df, count_labels(train_df), sample_bound, key=Finding._fields
        ).collect()
    )
    examples = [(Finding(*row[:3]), row.label) for row in sample]
    contexts = [finding for finding, _ in examples] or [Finding("", "", "")]
    n_variants = ceil(_MIN_TRAINING_VARIANTS / len(contexts))
    examples += [
        variant
        for finding in contexts
        for variant in generate_variants(finding, n_variants)
    ]
    network = fit_network(*zip(*examples), seed=seed)

    histogram = _logit_histogram(labelled.where(is_held_out), network)
    return (
        calibrate(network, *histogram.T, min_recall=min_recall)
        if len(histogram)
        else SecretModel(network)
    )


def calibrate(
    network: CharacterNetwork,
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    *,
    min_recall: float,
) -> SecretModel:
    """Fit Platt scaling and select a threshold from a histogram of held-out findings, sorted by ascending logit."""
    n_secret = counts @ labels
    n_benign = counts @ (1 - labels)
    # Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable.
    targets = np.where(labels == 1, (n_secret + 1) / (n_secret + 2), 1 / (n_benign + 2))
    features = np.stack([logits, np.ones_like(logits)])
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = sigmoid(coefficients @ features)
        hessian = (
            features * counts * fitted * (1 - fitted)
        ) @ features.T + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features @ (counts * (fitted - targets))
        )
    probabilities = sigmoid(coefficients @ features)
    recalls = np.cumsum((counts * labels)[::-1])[::-1] / n_secret
    threshold = min(0.5, float(probabilities[recalls >= min_recall].max()))
    recall = float((counts * labels)[probabilities >= threshold].sum() / n_secret)
    return SecretModel(
        network, float(coefficients[0]), float(coefficients[1]), threshold, recall
    )


def _logit_histogram(held_out: DataFrame, network: CharacterNetwork) -> np.ndarray:
    """Return sorted (logit, label, count) rows for all findings and their variants, with logits floored into bins."""
    n_variants = ceil(_MIN_CALIBRATION_VARIANTS / max(1, held_out.count()))

    def iter_examples(batch: pa.RecordBatch) -> Iterator[tuple[Finding, int]]:
        for *fields, label in zip(*(column.to_pylist() for column in batch.columns)):
            yield Finding(*fields), label
            yield from generate_variants(Finding(*fields), n_variants)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (example for batch in batches for example in iter_examples(batch))
        while example_batch := list(islice(examples, _FINDING_BATCH_SIZE)):
            findings, labels = zip(*example_batch)
            logits = (
                np.floor(np.clip(network.logits(findings), -50, 50) / _LOGIT_STEP)
                * _LOGIT_STEP
            )
            yield pa.record_batch(
                {"logit": logits, "label": pa.array(labels, pa.int32())}
            )

    counts = (
        held_out.mapInArrow(score_batches, "logit double, label int")
        .groupBy("logit", "label")
        .count()
    )
    return np.array(sorted(counts.collect()), dtype=float)


def _candidate_spans(texts: Sequence[str]) -> list[list[Span]]:
    """Return each text's rule matches and the candidates not contained in one, sorted by start offset."""
    spans = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())

    def iter_matches(pattern: re.Pattern) -> Iterator[tuple[int, re.Match]]:
        # Prefilter with Arrow's regex engine, which rejects non-matching texts much faster than backtracking does.
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern.pattern)
        ).to_pylist():
            yield from (
                (text_idx, match) for match in pattern.finditer(texts[text_idx])
            )

    for kind, (pattern, min_chars) in {**RULES, LEARNED: _CANDIDATE}.items():
        for text_idx, match in iter_matches(pattern):
            if len(match[pattern.groups]) >= min_chars:
                spans[text_idx].append(
                    Span(kind, *match.span(pattern.groups), match.start())
                )
    for text_idx, cue_match in iter_matches(_CUE):
        if match := _AFTER_CUE.match(texts[text_idx], cue_match.end()):
            spans[text_idx].append(Span(LEARNED, *match.span(), match.start()))
    return [
        list(_drop_covered_candidates(sorted(text_spans, key=lambda span: span.start)))
        for text_spans in spans
    ]


def _drop_covered_candidates(spans: Sequence[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.kind != LEARNED or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _extract_finding(text: str, span: Span) -> Finding:
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    return Finding(
        before, text[span.start : span.end], text[span.end : span.end + CONTEXT_CHARS]
    )


def _mask_secrets(
    text: str, secrets: Sequence[tuple[str, int, int, float]], mask: str
) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
