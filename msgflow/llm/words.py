"""Word hashing for whole Arrow batches of text.

Operators that compare word sequences need the words of every text as numbers.  Doing
that per word in Python would dominate their cost, so texts are hashed as one byte
buffer with numpy: a word is the difference of two prefix sums of a 64-bit polynomial
hash, shifted to position 0.  Work proceeds in slices of a few megabytes, whatever the
size of the Arrow batch, so memory per task stays flat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that end a word: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: As WHITE_SPACE, with every ASCII character that is neither letter nor digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE)) | _U(1)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=_U)
    out[0] = 1
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * _U(pow(base, done, 1 << 64))
        done += more
    return out


@dataclass
class Words:
    """Hashed words of consecutive texts.  Words of text ``i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``; ``first_row`` is the batch row of text 0."""

    hashes: np.ndarray
    offsets: np.ndarray
    first_row: int

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, size: int, short_as_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` consecutive words inside one text, with the
        text each belongs to, in reading order.  With ``short_as_one`` a text of fewer
        words, but at least one, gives its whole sequence as a single run."""
        n, counts = len(self.hashes), self.counts
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.zeros(n, dtype=_U)
        factor = 1
        left = self.offsets[1:][text] - np.arange(n)
        for k in range(min(size, n)):
            factor = factor * 0xD1342543DE82EF95 % (1 << 64)
            part = self.hashes[k:] * _U(factor)
            if short_as_one:
                part = np.where(left[: n - k] > k, part, _U(0))
            total[: n - k] += part
        keep = left >= size
        if short_as_one:
            first = np.zeros(n, dtype=bool)
            first[self.offsets[:-1][counts > 0]] = True
            keep |= first & (counts[text] < size)
        return mix(total[keep]), text[keep]


def hash_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of every text of a string column, a slice of rows at a time.  Null texts
    have no words.  ``lower`` folds A-Z to a-z first."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        part = data[offsets[row] : offsets[end]]
        yield _hash_slice(part, offsets[row : end + 1] - offsets[row], row, separators, lower)
        row = end


def _hash_slice(data: np.ndarray, offsets: np.ndarray, row: int, separators: np.ndarray, lower: bool) -> Words:
    size = len(data)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:size])
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(size + 1, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    room = 1 << max(20, int(size).bit_length())
    sums = np.zeros(size + 1, dtype=_U)
    values = _BYTE_VALUES[(_LOWER if lower else _AS_IS)]
    np.cumsum(values[data] * _powers(_BASE, room)[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, room)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), row)


def distinct_per_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes within each text, ordered by text, then hash."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], text[keep]
