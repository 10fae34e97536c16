"""NumPy code point arrays for vectorised word tokenisation and hashing."""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import DTypeLike

# An odd hash base (the 64-bit golden ratio constant) and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class CodePointBatch:
    """The code points of a batch of texts in one array, with a newline before, between and after the texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.joined = "\n".join(["", *texts, ""])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        # The start offset of each text, followed by the array length.
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], object], dtype: DTypeLike) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return lookup[self.points]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position. `positions` must be in ascending order."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(positions, self.bounds)),
        )


def folded(character: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(character.lower()[0])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs of True. `mask` must begin and end with False."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2].copy(), boundaries[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so that any subset of bits is usable as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of an array in constant time. Equal spans have equal hashes."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers, out=self._sums[1:])
        self._rescale = np.uint64(pow(_HASH_BASE, -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._rescale
        )


class HashIndex:
    """Index over a small set of 64-bit hashes. A bitmap prefilter rejects most misses before the binary search."""

    _FLAG_BITS = 18

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._flags = np.zeros(2**self._FLAG_BITS, bool)
        self._flags[self._flag_of(self.hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `hashes` and their corresponding indices in `self.hashes`."""
        candidates = np.flatnonzero(self._flags[self._flag_of(hashes)])
        indices = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[indices] == hashes[candidates]
        return candidates[is_match], indices[is_match]

    def _flag_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._FLAG_BITS)).view(np.int64)
