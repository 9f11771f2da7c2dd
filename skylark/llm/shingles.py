"""Hashed word shingles of Arrow text columns, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 3
_DRAW = np.random.default_rng(5)
# A random number for each byte; capital letters A to Z count as small ones.
_LETTER = _DRAW.integers(1, 1 << 63, size=256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = [int(x) | 1 for x in _DRAW.integers(1, 1 << 63, size=WORDS)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, np.uint64(base))
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and where each text's words begin, with the end added.

    Words are runs of characters other than ASCII white space; a null text has none.
    """
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(column) + 1, dtype=np.int64)
    inside = ~_BLANK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Texts lie side by side: their borders part words too.
    full = offsets[:-1][np.diff(offsets) > 0]
    starts[full] = inside[full]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    first, after = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = 1 << int(len(data)).bit_length()
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[after] - sums[first]) * inverse[first]), np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word shingles.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    width = max(len(words) - WORDS + 1, 0)
    rows = np.zeros(width, dtype=np.uint64)
    for k, factor in enumerate(_PLACE):
        rows += words[k : k + width] * np.uint64(factor)
    rows = mix(rows)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WORDS:
            own = np.sort(rows[a : b - WORDS + 1])
            new = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own[new])
        elif b > a:
            short = sum(int(w) * f for w, f in zip(words[a:b], _PLACE, strict=False)) + (b - a)
            sets.append(mix(np.array([short & (2**64 - 1)], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
