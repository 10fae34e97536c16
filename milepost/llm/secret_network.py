"""A character-level CNN that classifies candidate strings as secret or benign from their content and context.

Characters use separate embeddings inside and outside the candidate, followed by one convolutional layer with ReLU.
Each filter is max-pooled over the window and mean-pooled over the candidate, and a linear layer produces the logit.
Long candidates are split across several windows and scored by their maximum logit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from milepost.llm.training import Adam, sigmoid

CONTEXT_CHARS = 24

_VALUE_CHARS = 48
_WINDOW_CHARS = _VALUE_CHARS + 2 * CONTEXT_CHARS
# Character ids are ASCII codes, shifted by this offset inside the candidate.
_IN_VALUE_OFFSET = 128
_DIMENSIONS, _KERNEL, _FILTERS = 12, 5, 32
_STEPS, _BATCH, _RATE = 500, 32, 0.02
_WINDOW_BATCH_SIZE = 128


class Finding(NamedTuple):
    """A candidate `value` with its surrounding context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharacterNetwork:
    embeddings: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        logits = np.full(len(findings), -np.inf)
        windows = _iter_windows(findings)
        while batch := list(islice(windows, _WINDOW_BATCH_SIZE)):
            finding_indices, char_ids = map(np.array, zip(*batch))
            np.maximum.at(logits, finding_indices, self._forward(char_ids)[-1])
        return logits

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy loss and return the gradient of each parameter, in field order."""
        patches, activations, pool_weights, pooled, logits = self._forward(char_ids)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_max, d_mean = np.hsplit(np.outer(d_logits, self.head), 2)
        d_conv = pool_weights[:, :, None] * d_mean[:, None, :]
        d_conv[
            np.arange(len(labels))[:, None],
            activations.argmax(axis=1),
            np.arange(_FILTERS),
        ] += d_max
        d_conv = (d_conv * (activations > 0)).reshape(-1, _FILTERS)
        d_patches = (d_conv @ self.kernel.T).reshape(-1, _DIMENSIONS)
        patch_char_ids = sliding_window_view(char_ids, _KERNEL, axis=1).ravel()
        d_embeddings = np.stack(
            [
                np.bincount(patch_char_ids, grad, 2 * _IN_VALUE_OFFSET)
                for grad in d_patches.T
            ],
            axis=1,
        )
        return [
            d_embeddings,
            patches.T @ d_conv,
            d_conv.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(),
        ]

    def _forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the intermediate values, followed by the logits."""
        patch_char_ids = sliding_window_view(char_ids, _KERNEL, axis=1)
        patches = self.embeddings.take(patch_char_ids, axis=0).reshape(
            -1, _KERNEL * _DIMENSIONS
        )
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0).reshape(
            len(char_ids), -1, _FILTERS
        )
        value_mask = (patch_char_ids[:, :, _KERNEL // 2] >= _IN_VALUE_OFFSET).astype(
            activations.dtype
        )
        pool_weights = value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        pooled = np.hstack(
            [activations.max(axis=1), (pool_weights[:, None, :] @ activations)[:, 0]]
        )
        return (
            patches,
            activations,
            pool_weights,
            pooled,
            pooled @ self.head + self.head_bias,
        )


def fit_network(
    findings: Sequence[Finding], labels: Sequence[int], seed: int = 0
) -> CharacterNetwork:
    """Train the network on findings labelled 1 (secret) or 0 (benign)."""
    rng = np.random.default_rng(seed)
    shapes = (
        (2 * _IN_VALUE_OFFSET, _DIMENSIONS),
        (_KERNEL * _DIMENSIONS, _FILTERS),
        _FILTERS,
        2 * _FILTERS,
        1,
    )
    parameters = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    network = CharacterNetwork(*parameters)
    optimizer = Adam(*parameters)
    finding_indices, char_ids = map(np.array, zip(*_iter_windows(findings)))
    labels = np.array(labels)[finding_indices]
    # Sample findings uniformly, regardless of how many windows each has.
    sample_probs = 1 / np.bincount(finding_indices)[finding_indices] / len(findings)
    for step, batch_indices in enumerate(
        rng.choice(len(finding_indices), (_STEPS, _BATCH), p=sample_probs)
    ):
        optimizer.step(
            network.gradients(char_ids[batch_indices], labels[batch_indices]),
            _RATE * (1 - step / _STEPS),
        )
    return network


def encode_window(before: str, value: str, after: str) -> np.ndarray:
    """Encode a window as character ids, with the value at a fixed offset. Non-ASCII characters are encoded as `?`."""
    window = (
        before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS) + value + after[:CONTEXT_CHARS]
    ).ljust(_WINDOW_CHARS)
    char_ids = np.frombuffer(window.encode("ascii", "replace"), np.uint8).copy()
    char_ids[CONTEXT_CHARS : CONTEXT_CHARS + len(value)] += _IN_VALUE_OFFSET
    return char_ids


def _iter_windows(findings: Sequence[Finding]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (finding index, encoded window) pairs that cover every character of every value."""
    for finding_idx, (before, value, after) in enumerate(findings):
        last_start = max(0, len(value) - _VALUE_CHARS)
        for start in (*range(0, last_start, _VALUE_CHARS), last_start):
            yield finding_idx, encode_window(
                before, value[start : start + _VALUE_CHARS], after
            )
