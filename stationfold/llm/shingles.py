"""Hashes of word windows of a text, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

WINDOW = 5
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended as texts get longer."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(1 << 16, 1 << (n + 1).bit_length())
            steps = np.ones(size, np.uint64)
            steps[1:] = np.uint64(_BASE)
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = np.uint64(_BASE_INVERSE)
            cls.down = np.multiply.accumulate(steps)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def normalized(text: str | None) -> bytes:
    """The words of ``text`` with A-Z in lower case, one space between them."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def shingle_hashes(words: bytes, window: int = WINDOW) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``window``-word runs of :func:`normalized` text.

    A text with fewer words is one run; a text without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    chars = np.frombuffer(words, np.uint8)
    up, down = _Powers.upto(len(chars))
    before = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up, out=before[1:])
    gaps = np.flatnonzero(chars == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(chars)]))
    if len(starts) > window:
        starts, ends = starts[: 1 - window], ends[window - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(mixed((before[ends] - before[starts]) * down[starts]))
