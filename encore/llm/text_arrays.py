"""Texts of Arrow batches as flat byte arrays, and hashes of all their words at once.

The texts of a slice lie end to end in one array, so numpy handles millions of
words without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A random odd multiplier and, for each byte, a random value.
BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Texts(NamedTuple):
    """Rows ``first`` and on of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[Texts]:
    """The texts of a string or binary column, null as empty, about ``most_bytes`` at a time.

    A longer text is a slice of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield Texts(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for ``1 << bits`` places."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    out = []
    for base in (BASE, inverse):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any byte ranges of ``data``, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self._up, self._down = _powers(max(20, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every place on that has as many."""
        sums = self._sums[size:] - self._sums[:-size]
        return mix(sums * self._down[:len(sums)] + np.uint64(size))


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every word; ASCII white space parts words."""
    n, offsets = len(texts.data), texts.offsets
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[texts.data]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def shingles(texts: Texts, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words, A-Z taken as a-z.

    A text with fewer words has all of them as its one run; without words it
    has none.
    """
    doc, start, end = words(texts)
    if not len(doc):
        return doc, np.zeros(0, np.uint64)
    word = RangeHash(LOWER[texts.data])(start, end)
    count = np.bincount(doc, minlength=len(texts.offsets) - 1)
    length = np.minimum(count[doc], size)  # of the runs of each word's text
    first = np.concatenate([[0], np.cumsum(count)[:-1]])[doc]
    place = np.arange(len(doc)) - first
    starts = place <= count[doc] - length
    padded, total = np.concatenate([word, np.zeros(size, np.uint64)]), np.zeros(len(doc), np.uint64)
    for k in range(size):
        own = padded[k:k + len(doc)] * _powers(20)[0][k + 1]
        total += np.where(k < length, own, np.uint64(0))
    return doc[starts], mix(total[starts] + length[starts].astype(np.uint64))
