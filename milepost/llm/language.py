"""Language identification from averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are character n-grams of length one to four, with word boundaries counted as characters. Averaging discards
how much evidence a text provides, so the logits are scaled by a power of the text length, calibrated on held-out
texts. This makes the confidence a probability, and predictions below a given threshold are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.llm.characters import CodePointBatch, folded
from milepost.llm.scanning import batch_text_chunks, sanitised_text, with_scan_columns
from milepost.llm.training import SampleBound, balanced_sample, count_labels, softmax

UNDETERMINED = "und"
TRAINING_BOUND = SampleBound(rows=2000, chars=2_000_000)

_NO_LETTER = re.compile(r"[\W\d_]")
_BUCKET_BITS = 16
_DIMENSIONS = 16
# Odd multiplier for Fibonacci hashing: the 32-bit golden ratio constant.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Training texts are split into examples that cycle through these word counts, so the model also learns short texts.
# Word length is capped to handle scripts without spaces.
_EXAMPLE_WORD = re.compile(r"\S{1,24}")
_EXAMPLE_WORDS = (1, 2, 4, 8, 16, 32)
_BATCH_SIZE = 64
_EPOCHS, _MIN_STEPS = 2, 300
_EMBEDDING_RATE, _SOFTMAX_RATE = 4.0, 0.002
_CALIBRATION_EVERY = 5


class _Subwords:
    """Subword hash buckets for a batch of texts: a row per n-gram length, a column per character, 0 for no n-gram."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = CodePointBatch(texts)
        letters = code_points.map(lambda char: folded(char) * char.isalpha(), np.uint32)
        in_word = letters != 0
        unigrams = (letters + np.uint32(2**21)) * _HASH_MULTIPLIER
        bigrams = (np.roll(letters, 1) * _HASH_MULTIPLIER + letters) * _HASH_MULTIPLIER
        trigrams = (bigrams + np.roll(letters, -1) + 1) * _HASH_MULTIPLIER
        fourgrams = (trigrams + np.roll(letters, -2) + 1) * _HASH_MULTIPLIER
        hashes = np.stack([unigrams, bigrams, trigrams, fourgrams])
        is_valid = np.stack(
            [
                in_word,
                in_word | np.roll(in_word, 1),
                in_word,
                in_word & np.roll(in_word, -1),
            ]
        )
        self.buckets = (((hashes >> (32 - _BUCKET_BITS)) + 1) * is_valid)[:, 1:].astype(
            np.intp
        )
        self._bounds = code_points.bounds - 1
        self.counts = np.add.reduceat(
            is_valid[:, 1:].sum(axis=0, dtype=np.uint8),
            self._bounds[:-1],
            dtype=np.int64,
        )

    def average(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        sums = [
            np.add.reduceat(row[self.buckets].sum(axis=0), self._bounds[:-1])
            for row in embeddings
        ]
        return (np.array(sums) / np.maximum(self.counts, 1)).T

    def add_to(self, embeddings: np.ndarray, updates: np.ndarray) -> None:
        """Distribute each text's update evenly across its subword embeddings, in place."""
        deltas = (updates.T / np.maximum(self.counts, 1)).astype(embeddings.dtype)
        for row, delta in zip(
            embeddings, np.repeat(deltas, np.diff(self._bounds), axis=1)
        ):
            np.add.at(row, self.buckets.ravel(), np.tile(delta, len(self.buckets)))
        embeddings[:, 0] = 0


@dataclass(frozen=True)
class LanguageModel:
    """`embeddings` has one column per bucket and `weights` one per language; later fields hold the calibration."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    longest_calibrated: int = 1

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        sums = np.zeros((len(texts), len(self.embeddings)))
        counts = np.zeros(len(texts), np.int64)
        for chunks in batch_text_chunks(texts, _NO_LETTER):
            subwords = _Subwords(chunks.texts)
            sums[chunks.owners] += (
                subwords.average(self.embeddings) * subwords.counts[:, None]
            )
            counts[chunks.owners] += subwords.counts
        return sums / np.maximum(counts, 1)[:, None] @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scales = (
            self.sharpness
            * np.clip(counts, 1, self.longest_calibrated) ** self.length_power
        )
        return softmax(logits * scales[:, None] + self.log_priors)

    def scan(self, texts: Sequence[str]) -> dict[str, Sequence]:
        logits, counts = self.logits(texts)
        probs = self.probabilities(logits, counts)
        predictions = [
            self.languages[best] if n else UNDETERMINED
            for best, n in zip(probs.argmax(axis=1), counts)
        ]
        is_determined = [prediction != UNDETERMINED for prediction in predictions]
        return {
            "language": predictions,
            "confidence": probs.max(axis=1) * is_determined,
        }


def train_language_model(
    docs: DataFrame, bound: SampleBound = TRAINING_BOUND, *, seed: int = 0
) -> LanguageModel:
    """Train a model to predict `lang` on a sample of whole texts, with `bound` split equally across languages.

    Rows with a null `lang` or no letters are ignored. Language priors are computed from all remaining rows.
    If there are none, the model always predicts `UNDETERMINED`.
    """
    labelled = docs.select(
        "doc_id", sanitised_text(), col("lang").cast("string").alias("label")
    )
    labelled = labelled.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = count_labels(labelled)
    sample = balanced_sample(
        labelled.withColumn("n_chars", F.length("text")),
        counts,
        bound,
        key=["doc_id", "text"],
    )
    return fit_language_model(
        sorted(set(sample.select("label", "text").collect())), counts, seed=seed
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.9
) -> DataFrame:
    """Add the predicted `language` of each whole text, its probability as `confidence`, and a `rejected` flag.

    A text that is null or has no letters is `UNDETERMINED` with confidence 0. Ties go to the first language in
    alphabetical order. Predictions depend only on the row's text, so duplicate rows get identical results.
    """
    predictions = with_scan_columns(
        docs.drop("rejected"), model.scan, "language string, confidence double"
    )
    return predictions.withColumn("rejected", col("confidence") < min_confidence)


def fit_language_model(
    labelled: Sequence[tuple[str, str]], counts: dict[str, int], *, seed: int = 0
) -> LanguageModel:
    """Fit a model on (language, text) pairs sorted by language. Priors are derived from the per-language `counts`."""
    languages = tuple(dict.fromkeys(language for language, _ in labelled))
    if not languages:
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 2**_BUCKET_BITS + 1), np.float32),
            np.eye(1),
            np.zeros(1),
        )
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for i, text in enumerate(
            (text for text_language, text in labelled if text_language == language),
            start=1,
        ):
            examples = train_set if i % _CALIBRATION_EVERY else calibration_set
            examples.extend((example, label) for example in _split_into_examples(text))
    embeddings, weights = _fit_sgd(
        train_set, len(languages), np.random.default_rng(seed)
    )
    if len(languages) < _DIMENSIONS:
        # Both layers are linear, so applying the softmax weights first gives the same logits from fewer lookups.
        embeddings = (weights.T @ embeddings).astype(np.float32)
        weights = np.eye(len(languages))
    priors = np.array([counts[language] for language in languages])
    model = LanguageModel(languages, embeddings, weights, np.log(priors / priors.sum()))
    return _calibrate(model, calibration_set) if calibration_set else model


def _split_into_examples(text: str) -> list[str]:
    words = _EXAMPLE_WORD.findall(text)
    examples = []
    start = 0
    for length in cycle(_EXAMPLE_WORDS):
        if start >= len(words):
            break
        examples.append(" ".join(words[start : start + length]))
        start += length
    return examples


def _fit_sgd(
    examples: Sequence[tuple[str, int]], n_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((_DIMENSIONS, 2**_BUCKET_BITS + 1), np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, n_languages))
    n_steps = max(_MIN_STEPS, _EPOCHS * len(examples) // _BATCH_SIZE)
    batches = np.resize(
        rng.permutation(len(examples)), (n_steps, min(_BATCH_SIZE, len(examples)))
    )
    for step, batch_indices in enumerate(batches):
        texts, labels = zip(*(examples[i] for i in batch_indices))
        subwords = _Subwords(texts)
        hidden = subwords.average(embeddings)
        errors = softmax(hidden @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        errors *= 1 - step / n_steps
        subwords.add_to(embeddings, -_EMBEDDING_RATE * errors @ weights.T)
        weights -= _SOFTMAX_RATE * hidden.T @ errors
    return embeddings, weights


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[str, int]]
) -> LanguageModel:
    """Grid-search the logit scaling that minimises log loss on held-out examples, weighted by language priors."""
    texts, labels = zip(*examples)
    labels = np.array(labels)
    logits, counts = model.logits(texts)
    sample_weights = np.exp(model.log_priors)[labels] / np.bincount(labels)[labels]

    def log_loss(candidate: LanguageModel) -> float:
        return -sample_weights @ np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-6
        )

    candidates = (
        replace(
            model,
            sharpness=sharpness,
            length_power=power,
            longest_calibrated=max(1, int(counts.max())),
        )
        for sharpness, power in product(
            np.geomspace(1 / 64, 4, 17), (0, 0.25, 0.5, 0.75, 1)
        )
    )
    return min(candidates, key=log_loss)
