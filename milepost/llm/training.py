"""Shared classifier utilities: the holdout split, bounded training samples and numerical optimisation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleBound:
    """Maximum row count and total character count of a training sample."""

    rows: int
    chars: int


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def count_labels(df: DataFrame) -> dict:
    """Return the row count per `label`, sorted by label."""
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    return dict(sorted(counts))


def balanced_sample(
    df: DataFrame, label_counts: dict, bound: SampleBound, *, key: Sequence[str]
) -> DataFrame:
    """Sample distinct, untruncated rows, splitting `bound` equally across `label` values. `n_chars` is a row's size.

    `label_counts` holds the row count per label. Sampling hashes `key`, so it is independent of order and partitioning.
    """
    if not label_counts:
        return df.limit(0)
    max_rows = max(1, bound.rows // len(label_counts))
    max_chars = bound.chars // len(label_counts)
    # Pre-sample with a small margin before the shuffle to bound the number of rows ranked per label.
    fractions = create_map(
        *(
            lit(item)
            for label, n in label_counts.items()
            for item in (label, (1.2 * max_rows + 20) / n)
        )
    )
    sample_hash = _hash_to_unit_interval(*key)
    window = (
        Window.partitionBy("label")
        .orderBy(sample_hash, *key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.where(
            (sample_hash < fractions[col("label")]) & (col("n_chars") <= max_chars)
        )
        .distinct()
        .withColumn(
            "fits",
            (count("*").over(window) <= max_rows)
            & (F.sum("n_chars").over(window) <= max_chars),
        )
        .where("fits")
        .drop("fits")
    )


def uniform_sample(df: DataFrame, n_rows: int, max_rows: int, *, key: str) -> pa.Table:
    """Collect at most `max_rows` of the `n_rows` input rows, sampled and ordered by a hash of their unique `key`."""
    return (
        df.where(_hash_to_unit_interval(key) < max_rows / max(1, n_rows))
        .orderBy(_hash_to_unit_interval(key))
        .limit(max_rows)
        .toArrow()
    )


def _hash_to_unit_interval(*key: str) -> Column:
    """Hash the key columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key), 11) / 2.0**53


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
