"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

# Odd constants that spread the bits of word and shingle hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(2).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _first_powers(base: int) -> np.ndarray:
    ones = np.full(1 << 20, base, np.uint64)
    ones[0] = 1
    return np.cumprod(ones)


def _powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``size - 1``; those for short texts are kept."""
    known = _first_powers(base)
    if size <= len(known):
        return known[:size]
    ones = np.full(size, base, np.uint64)
    ones[0] = 1
    return np.cumprod(ones)


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span ``[start, end)`` of the bytes ``raw``.

    All spans are hashed at once: a running polynomial over the bytes, cut at
    the spans and shifted back to their starts.
    """
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)))))
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(raw))[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, with A to Z in lower case.

    Words are separated by the six ASCII white-space characters.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    capital = (raw >= 65) & (raw <= 90)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    return span_hashes(raw + np.uint8(32) * capital, start, end)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    Fewer words are one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = total + words[i:len(words) - width + 1 + i] * _PLACES[i]
    return np.unique(mix(total))
