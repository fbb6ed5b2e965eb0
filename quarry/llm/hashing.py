"""Words, shingles and their 64-bit hashes for many texts at once.

A word is a maximal run of characters other than the six ASCII white-space
characters. These are single bytes in UTF-8, so words are found and hashed on
the bytes of a whole Arrow column with a fixed number of numpy passes, without
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_601)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = _U(0x9E3779B97F4A7C15)
_WORD_BASE = _U(0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.bases = (base, _U(pow(int(base), -1, 2**64)))
        self.tables = tuple(np.ones(1, np.uint64) for _ in self.bases)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            steps = [np.full(max(n, BLOCK_BYTES + 1), b, np.uint64) for b in self.bases]
            for s in steps:
                s[0] = 1
            self.tables = tuple(np.multiply.accumulate(s) for s in steps)
        return self.tables[0][:n], self.tables[1][:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, whatever its place: equal content gives equal hashes."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts in order: byte ranges, the text each belongs to, and its hash."""

    first: int
    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all runs of ``size`` words within one text, and the hashes of the runs."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return at, range_hashes(self.hash, at, at + size, _WORDS)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word ranges ``[start, end)``."""
        return range_hashes(self.hash, starts, ends, _WORDS)


def word_blocks(texts: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of ``texts`` (null: none), in blocks of whole texts of about ``block_bytes``.

    ``fold_case`` lower-cases A to Z. ``Words.first`` is the index of a block's first text.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        data = raw[offsets[lo] : offsets[hi]]
        if fold_case:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        bounds = offsets[lo : hi + 1] - offsets[lo]
        inside = (data != 32) & ((data < 9) | (data > 13))
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(
            lo, hi - lo, data, start, end, np.searchsorted(bounds, start, "right") - 1,
            range_hashes(_BYTE_VALUES[data], start, end, _BYTES),
        )
        lo = hi
