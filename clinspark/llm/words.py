"""Words of whole texts and their hashes, found for many texts at once with NumPy.

The functions run inside Spark tasks on Arrow columns. Texts are taken in blocks of
about a megabyte, so memory stays small; one longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

# Which bytes of UTF-8 text belong to a word: all but ASCII white space, or only
# ASCII letters, digits and everything outside ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, BLOCK + 1)
_INV = _powers(pow(_BASE, -1, 2**64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start[i]:end[i]]`` for each i; starts and ends ascend."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        n = int(end[j - 1]) - low
        powers, inverse = (_POW, _INV) if n <= BLOCK else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[low:low + n] * powers[:n], out=total[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def text_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = AS_IS) -> np.ndarray:
    """Hash of the bytes of each range."""
    return range_hashes(_BYTES[fold[data]], start, end)


@dataclass
class Block:
    """Words of consecutive texts: ``row`` is the text's place in the column."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    fold: np.ndarray

    def hashes(self) -> np.ndarray:
        return text_hashes(self.data, self.start, self.end, self.fold)

    def bounds(self) -> np.ndarray:
        """Place of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.first_row, self.first_row + len(self.offsets)))


def blocks(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS, size: int = BLOCK) -> Iterator[Block]:
    """Words of all texts of a column, in blocks of about ``size`` bytes; a null text has none."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        a = 0
        while a < len(chunk):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
            own = offsets[a:b + 1] - offsets[a]
            yield _scan(data[offsets[a]:offsets[b]], own, a, inside, fold)
            a = b


def _scan(data: np.ndarray, offsets: np.ndarray, first_row: int, inside: np.ndarray, fold: np.ndarray) -> Block:
    within = inside[data]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1]
    last[:-1] &= ~within[1:]
    first[cut], last[cut - 1] = within[cut], within[cut - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1 + first_row
    return Block(data, offsets, first_row, start, end, row, fold)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; those that span two texts are the caller's to leave out."""
    m = max(0, len(hashes) - n + 1)
    out = np.zeros(m, np.uint64)
    for j in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[j:j + m]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out
