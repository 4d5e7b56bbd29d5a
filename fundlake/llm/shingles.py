"""Word and shingle hashes of many texts at once.

Texts arrive as Arrow columns. Their bytes are hashed as one array, so the cost per text
is small and a long text needs no special case. Words are runs of digits, letters and
non-ASCII characters; ASCII letters are taken in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                  for b in range(256)], np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and row bounds of runs of rows of about ``SLICE_BYTES``."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the row it belongs to."""
    letters = _FOLD[data]
    inside = letters != 0
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers, inverses = _powers(1 << (max(len(data), SLICE_BYTES) - 1).bit_length())
    terms = letters * powers[:len(data)]
    sums = np.cumsum(terms, dtype=np.uint64)
    hashes = mix((sums[ends] - sums[starts] + terms[starts]) * inverses[starts])
    return hashes, np.searchsorted(bounds, starts, side="right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and its row, in order.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    base = np.uint64(_BASE)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * base + words[i:i + len(total)]
    whole = rows[:len(total)] == rows[size - 1:] if len(total) else np.zeros(0, bool)
    hashes, owners = mix(total[whole]), rows[:len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(rows, short)
        extra = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = i < counts[short]
            extra[more] = extra[more] * base + words[first[more] + i]
        at = np.searchsorted(owners, short)
        hashes, owners = np.insert(hashes, at, mix(extra)), np.insert(owners, at, short)
    return hashes, owners
