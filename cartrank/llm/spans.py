"""Hashes of many spans of one byte string at once.

With an odd base, the powers of the base have inverses modulo 2**64, so the hash of any span comes
from two running sums. Equal spans get equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """Keeps the powers of the base, which grow to the longest string seen."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = 1 << (n - 1).bit_length()
            steps = np.full(n, _BASE)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps = np.full(n, _INVERSE)
            steps[0] = 1
            self.inverses = np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of a uint8 array, one more than it has bytes."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def word_grams(text: str | None, n: int, hasher: SpanHasher) -> np.ndarray:
    """The distinct hashes, sorted, of all runs of ``n`` lower-case words; a shorter text is one run.

    Words are what white space separates. A text without words has none.
    """
    words = " ".join((text or "").lower().split())
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(words.encode("utf-8", "replace"), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    k = min(n, len(starts))
    return np.unique(hasher.hashes(hasher.sums(data), starts[: len(starts) - k + 1], ends[k - 1 :]))
