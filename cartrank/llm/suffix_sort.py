"""Two-stage suffix sorting of one byte string, up to a given depth."""

from __future__ import annotations

import numpy as np

from cartrank.llm.spans import SpanHasher


def sort_suffixes(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Start positions in order of the ``depth`` bytes that follow them; ties are in any order.

    ``wanted`` marks the positions to sort, all by default.

    Suffixes smaller than their successors are sorted directly. Every other suffix follows from its
    successor: scanning the buckets of equal first bytes from the lowest up, each suffix found puts
    its predecessor next into the bucket of the predecessor's first byte.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    needed = np.ones(n, bool) if wanted is None else wanted.copy()
    if n < 2:
        return np.flatnonzero(needed)
    # Equal neighbours share the type of the next byte that differs; the end counts as lowest.
    change = np.flatnonzero(data[:-1] != data[1:])
    rises = np.append(data[change] < data[change + 1], False)
    smaller = rises[np.searchsorted(change, np.arange(n))]

    after = np.flatnonzero(needed & ~smaller) + 1  # the successors that others follow from
    while len(after := after[after < n]):
        after = after[~needed[after]]
        needed[after] = True
        after = after[~smaller[after]] + 1

    letters = text.decode("latin-1")
    direct = np.flatnonzero(smaller & needed)
    direct = direct[np.argsort(data[direct], kind="stable")]
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        induced[data[-1]].append(np.array([n - 1]))
    follows = needed & ~smaller

    done = []
    for byte in range(256):
        waves = induced[byte]
        for found in waves:  # grows while a run of this byte is walked back
            _induce(found, data, follows, induced)
        own = direct[cuts[byte] : cuts[byte + 1]].tolist()
        own.sort(key=lambda i: letters[i : i + depth])
        sorted_ = np.array(own, np.int64)
        _induce(sorted_, data, follows, induced)
        done += [*waves, sorted_]
    order = np.concatenate(done)
    return order if wanted is None else order[wanted[order]]


def _induce(found: np.ndarray, data: np.ndarray, follows: np.ndarray, induced: list[list[np.ndarray]]) -> None:
    before = found[found > 0] - 1
    before = before[follows[before]]
    if len(before):
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        for part in np.split(before, starts[1:]):
            induced[data[part[0]]].append(part)


def common_prefixes(sums: np.ndarray, order: np.ndarray, depth: int, hasher: SpanHasher) -> np.ndarray:
    """Length of the common prefix, up to ``depth``, of each suffix and the one before it in order.

    Found by halving, comparing hashes of spans; ``sums`` are the hasher's running sums of the text.
    """
    length = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return length
    a, b, n = order[1:].copy(), order[:-1].copy(), len(sums) - 1
    step = 1 << depth.bit_length()
    while step := step >> 1:
        fits = np.maximum(a, b) + step <= n
        end_a, end_b = np.minimum(a + step, n), np.minimum(b + step, n)
        same = fits & (
            (sums[end_a] - sums[a]) * hasher.inverses[a] == (sums[end_b] - sums[b]) * hasher.inverses[b]
        )
        a += step * same
        b += step * same
    length[1:] = np.minimum(a - order[1:], depth)
    return length
