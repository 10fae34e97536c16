"""Toxicity classification by multiple-instance learning: sentence scores are learned from document-level labels.

A logistic model scores each sentence from its unigrams, word prefixes and bigrams. A document is toxic if any
sentence is, so its score is the noisy-or `1 - prod(1 - sentence score)`. Training maximises the likelihood of the
document labels under that rule; no sentence-level labels are used.

One sentence is enough to explain a label, so an insult that co-occurs with others would never be learned. Each
training step therefore randomly masks candidate sentences in toxic documents (dropout: Srivastava et al., 2014),
and features with stronger document-level evidence are penalised less (adaptive lasso: Zou, 2006).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from milepost.llm.characters import (
    CodePointBatch,
    HashIndex,
    SpanHasher,
    folded,
    mix64,
    find_runs,
)
from milepost.llm.scanning import (
    TextChunks,
    batch_text_chunks,
    sanitised_text,
    scan_as_struct,
    iter_strings,
    text_hash,
    with_scan_columns,
)
from milepost.llm.training import (
    Adam,
    SampleBound,
    balanced_sample,
    count_labels,
    sigmoid,
)

THRESHOLD = 0.3
TRAINING_BOUND = SampleBound(rows=8000, chars=20_000_000)

_OUTPUT_SCHEMA = "toxicity double, offending_sentences array<struct<start: bigint, end: bigint, score: double>>"
_SENTENCE_ENDS = ".!?\n。！？؟।"
# Split long texts at sentence boundaries, or at word boundaries if a sentence is thousands of characters long.
_CHUNK_BOUNDARY = re.compile(rf"[{_SENTENCE_ENDS}]|\W(?=[^{_SENTENCE_ENDS}]{{4096}})")
_PREFIX_LENGTHS = range(3, 9)

# Feature selection thresholds: the minimum document frequency in toxic documents, and the minimum G statistic for
# over-representation relative to clean documents.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_G_STATISTIC = 12.0

# Initial bias and weights, and the regularisation strengths for a feature at the minimum G statistic.
_CLEAN_LOGIT, _FIRST_WEIGHT = -12.0, 6.0
_L1, _L2 = 0.5, 0.02
_TRAINING_STEPS = 300
_DROPOUT = 0.25


class _Sentences:
    """Sentence spans and their hashed features for a batch of text chunks."""

    def __init__(self, chunks: TextChunks) -> None:
        characters = CodePointBatch(chunks.texts)
        starts, ends = find_runs(characters.map(str.isalnum, bool))
        terminators_before = np.cumsum(
            characters.map(_SENTENCE_ENDS.__contains__, bool), dtype=np.int32
        )[starts]
        is_first = np.diff(terminators_before, prepend=0) > 0
        is_last = np.roll(is_first, -1)
        chunk_ids = characters.owners(starts[is_first])
        offsets = characters.bounds[chunk_ids] - chunks.starts[chunk_ids]
        self.text = chunks.owners[chunk_ids]
        self.start = starts[is_first] - offsets
        self.end = ends[is_last] - offsets

        sentence_ids = np.cumsum(is_first, dtype=np.int32) - 1
        hasher = SpanHasher(characters.map(folded, np.uint64))
        unigrams = mix64(hasher(starts, ends))
        bigram_starts = np.flatnonzero(~is_last)
        features = [
            unigrams,
            mix64(unigrams[bigram_starts] * 3 + unigrams[bigram_starts + 1]),
        ]
        feature_sentence_ids = [sentence_ids, sentence_ids[bigram_starts]]
        for length in _PREFIX_LENGTHS:
            longer_words = np.flatnonzero(ends - starts > length)
            features.append(hasher(starts[longer_words], starts[longer_words] + length))
            feature_sentence_ids.append(sentence_ids[longer_words])
        self.features = np.concatenate(features)
        self.feature_sentence = np.concatenate(feature_sentence_ids)


def _batch_sentences(texts: Sequence[str]) -> Iterator[_Sentences]:
    return map(_Sentences, batch_text_chunks(texts, _CHUNK_BOUNDARY))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model. A sentence's logit is `bias` plus the sum of its feature weights."""

    features: HashIndex
    weights: np.ndarray
    bias: float

    def scan(
        self, texts: Sequence[str], threshold: float = THRESHOLD
    ) -> dict[str, Sequence]:
        hazards = np.zeros(len(texts))
        toxic_spans = [[] for _ in texts]
        for sentences in _batch_sentences(texts):
            matches, feature_ids = self.features.find(sentences.features)
            weight_sums = np.bincount(
                sentences.feature_sentence[matches],
                self.weights[feature_ids],
                len(sentences.text),
            )
            np.add.at(hazards, sentences.text, np.logaddexp(0, self.bias + weight_sums))
            scores = sigmoid(self.bias + weight_sums)
            for i in np.flatnonzero(scores >= threshold):
                toxic_spans[sentences.text[i]].append(
                    (sentences.start[i], sentences.end[i], scores[i])
                )
        return {"toxicity": 1 - np.exp(-hazards), "offending_sentences": toxic_spans}


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleBound = TRAINING_BOUND
) -> ToxicityModel:
    """Train on a sample of whole documents within `bound`, class-balanced as far as the data allows.

    `labels` has `doc_id` and `toxic`, 0 or 1. Other values and null ids are ignored, and a document with both
    labels counts as toxic. If either class is missing, the model scores every document as clean.
    """
    toxic = col("toxic").cast("int")
    doc_labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    texts = docs.select("doc_id", text_hash(), sanitised_text())
    labelled = texts.select(
        "doc_id", "text_hash", F.length("text").alias("n_chars")
    ).join(doc_labels, "doc_id")
    label_counts = count_labels(labelled)
    sampled_keys = balanced_sample(labelled, label_counts, bound, key=["doc_id"])
    # Broadcast only the bounded sample, so only the sampled texts are shuffled. Grouping deduplicates the texts.
    sample = (
        texts.join(broadcast(sampled_keys), ["doc_id", "text_hash"])
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    sample = sample.toArrow().sort_by("text")
    toxic_fraction = label_counts.get(1, 0) / max(1, sum(label_counts.values()))
    return fit_toxicity_model(
        list(iter_strings(sample["text"])),
        sample["label"].to_numpy() == 1,
        toxic_fraction,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and the `offending_sentences` that individually score at least `threshold`.

    Spans are code point offsets from the start of the first word to the end of the last. A score depends only on
    the row's full text, so duplicate rows get the same score; a text without words scores 0.
    """
    return with_scan_columns(
        docs, lambda texts: model.scan(texts, threshold), _OUTPUT_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, without adding columns."""
    return docs.where(
        scan_as_struct(model.scan, _OUTPUT_SCHEMA)["toxicity"] < threshold
    )


def fit_toxicity_model(
    texts: Sequence[str], is_toxic: np.ndarray, toxic_fraction: float, seed: int = 0
) -> ToxicityModel:
    """Fit the model on labelled texts, weighting the classes to match the prior `toxic_fraction`."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(HashIndex(np.zeros(0, np.uint64)), np.zeros(0), -np.inf)
    features, g_statistics = _select_features(texts, is_toxic)
    bags = _SentenceBags(texts, features)
    penalty_factors = (_MIN_G_STATISTIC / g_statistics) ** 2
    clean_weight = (
        (1 - toxic_fraction) / toxic_fraction * is_toxic.sum() / (~is_toxic).sum()
    )
    # With zero initial weights, toxic labels would be attributed to featureless sentences and nothing would be learned.
    weights = np.full(len(features.hashes), _FIRST_WEIGHT)
    bias = np.full(1, _CLEAN_LOGIT)
    optimizer = Adam(weights, bias)
    rng = np.random.default_rng(seed)
    for step in range(_TRAINING_STEPS):
        weight_grads, bias_grad = bags.gradient(
            weights, bias, is_toxic, clean_weight, rng
        )
        optimizer.step(
            [weight_grads + penalty_factors * (_L1 + _L2 * weights), bias_grad],
            rate=0.4 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
        # Cap the bias so that length alone cannot make a document toxic, even if the features leave labels unexplained.
        np.minimum(bias, _CLEAN_LOGIT, out=bias)
    return ToxicityModel(
        HashIndex(features.hashes[weights > 0]), weights[weights > 0], float(bias[0])
    )


def _select_features(
    texts: Sequence[str], is_toxic: np.ndarray
) -> tuple[HashIndex, np.ndarray]:
    """Return the features that are significantly over-represented in toxic documents, with their G statistics."""
    toxic_features = np.concatenate(
        _distinct_features_per_text(
            [text for text, toxic in zip(texts, is_toxic) if toxic]
        )
    )
    hashes, toxic_counts = np.unique(toxic_features, return_counts=True)
    is_frequent = toxic_counts >= _MIN_TOXIC_DOCUMENTS
    hashes = hashes[is_frequent]
    toxic_counts = toxic_counts[is_frequent]
    toxic_total = len(toxic_features)
    del toxic_features
    clean_features = np.concatenate(
        _distinct_features_per_text(
            [text for text, toxic in zip(texts, is_toxic) if not toxic]
        )
    )
    clean_features.sort()
    clean_counts = np.searchsorted(clean_features, hashes, "right") - np.searchsorted(
        clean_features, hashes
    )

    expected = (toxic_total + 1) / (toxic_total + len(clean_features) + 2)
    observed = toxic_counts / (toxic_counts + clean_counts)
    g_statistics = 2 * toxic_counts * np.log(observed / expected)
    g_statistics += (
        2 * clean_counts * np.log(np.maximum(1 - observed, 1e-12) / (1 - expected))
    )
    is_significant = (observed > expected) & (g_statistics >= _MIN_G_STATISTIC)
    return HashIndex(hashes[is_significant]), g_statistics[is_significant]


def _distinct_features_per_text(texts: Sequence[str]) -> list[np.ndarray]:
    """Return batches of feature hashes, deduplicated per text, or per chunk for long texts."""
    batches = []
    for sentences in _batch_sentences(texts):
        text_ids = sentences.text[sentences.feature_sentence].astype(np.uint64)
        batches.append(
            sentences.features[
                np.unique(sentences.features + text_ids, return_index=True)[1]
            ]
        )
    return batches


class _SentenceBags:
    """Training documents as bags of sentences. A document's featureless sentences share one entry with a count."""

    def __init__(self, texts: Sequence[str], features: HashIndex) -> None:
        batches = []
        n_matched = 0
        unmatched_counts = np.zeros(len(texts))
        for sentences in _batch_sentences(texts):
            matches, feature_ids = features.find(sentences.features)
            matched_sentences, sentence_ids = np.unique(
                sentences.feature_sentence[matches], return_inverse=True
            )
            batches.append(
                (
                    feature_ids,
                    n_matched + sentence_ids,
                    sentences.text[matched_sentences],
                )
            )
            unmatched_counts += np.bincount(
                np.delete(sentences.text, matched_sentences), minlength=len(texts)
            )
            n_matched += len(matched_sentences)
        self._feature, self._sentence, matched_text_ids = map(
            np.concatenate, zip(*batches)
        )
        self._marked_text = matched_text_ids
        self._unmarked = unmatched_counts
        self._text = np.r_[matched_text_ids, np.arange(len(texts))]

    def gradient(
        self,
        weights: np.ndarray,
        bias: np.ndarray,
        is_toxic: np.ndarray,
        clean_weight: float,
        rng: Generator,
    ) -> tuple[np.ndarray, float]:
        """Return the weight and bias gradients of the negative log-likelihood for one random dropout mask."""
        dropout_mask = (rng.random(len(self._marked_text)) >= _DROPOUT) / (1 - _DROPOUT)
        counts = np.r_[
            np.where(is_toxic[self._marked_text], dropout_mask, 1), self._unmarked
        ]
        logits = bias + np.bincount(
            self._sentence, weights[self._feature], len(self._text)
        )
        sentence_hazards = np.logaddexp(0, logits)
        hazards = np.clip(np.bincount(self._text, counts * sentence_hazards), 1e-12, 50)
        hazard_grads = np.where(is_toxic, -1 / np.expm1(hazards), clean_weight)
        logit_grads = hazard_grads[self._text] * counts * -np.expm1(-sentence_hazards)
        return (
            np.bincount(self._feature, logit_grads[self._sentence], len(weights)),
            logit_grads.sum(),
        )
