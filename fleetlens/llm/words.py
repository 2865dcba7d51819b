"""Words and word n-grams of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of ASCII letters, digits and characters outside ASCII, with A-Z
lower-cased. Texts are joined into one byte array, so the work is a few array
passes however the text is split into documents; ``batches`` bounds how much of
a partition is joined at a time (one longer text still goes whole).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BATCH_BYTES = 300_000  # a text's arrays take about a hundred times as much memory for a moment

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# Byte -> 0 outside words, else the lower-cased byte.
_LETTER = np.zeros(256, dtype=np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _LETTER[_b] = _b
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)


class Words(NamedTuple):
    """Words of a batch: hash and byte range of each, and the first word of each text (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as longer batches come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            self.up, self.down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                                  for b in (_BASE, _INVERSE))
        return self.up[: n + 1], self.down[: n + 1]


_powers = _Powers()


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of a byte array, and the factors that make a difference of two independent of place.

    The hash of ``data[s:e]`` is ``(total[e] - total[s]) * down[s]``.
    """
    up, down = _powers.upto(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return total, down


def words_of(texts: list[str | None]) -> Words:
    """All words of the texts in order; a null text has none."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _LETTER[np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)]
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)]) if raw else np.zeros(1, np.int64)
    inside = np.concatenate([[False], data != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    total, down = prefix_hashes(data)
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n words, by its first word; runs over the end of a text are the caller's to drop."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out += hashes[i: i + count] * np.uint64(((i + 1) * 0xD1342543DE82EF95 | 1) & 0xFFFFFFFFFFFFFFFF)
    return mix(out + np.uint64(n))


def batches(sizes: list[int], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to about ``most``; a larger row makes a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
