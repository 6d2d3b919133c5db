"""Words of Arrow text columns as numpy arrays of 64-bit codes.

The operators that run inside Arrow tasks need the same first step: find the words
of many texts and give equal words equal codes.  Doing it per word in Python would
dominate every job, so it is done on the column's byte buffer, a slice of a few
hundred texts at a time: UTF-8 never uses a byte below 0x80 inside a longer
character, so ASCII separators can be found on bytes.

A word's code is a polynomial in its bytes, taken modulo 2**64 as a difference of two
running sums, which also gives the code of any run of words in one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])

_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_SLICE_BYTES, _SLICE_ROWS = 1 << 20, 512


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; different codes stay different."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def run_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One code for each run ``values[start:end]``, wherever in ``values`` it stands."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[:len(values)], out=total[1:])
    inverse = _power_table(_BASE_INVERSE, len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a slice of texts: their codes, byte ranges in ``data`` and the first
    word of each text (``first`` has one entry more than there are texts)."""

    data: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Code and first word of every run of ``size`` words within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        at = np.flatnonzero(np.arange(len(self.codes)) <= last)
        return run_codes(self.codes, at, at + size), at


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of bounded size.

    Yields the slice's first row, its bytes, and the byte offset of each text (one
    entry more than texts).  A null text has no bytes.  A slice holds at least one
    whole text, however long.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + _SLICE_ROWS, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, *, fold: bool = False,
          separators: bytes = SPACES) -> Words:
    """Find the words of a slice; ``fold`` gives A-Z the codes of a-z."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    inside = table[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    begins[filled[0]] = inside[filled[0]]
    stops[filled[1]] = inside[filled[1]]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = run_codes((FOLDED if fold else EXACT)[data], starts, ends)
    return Words(data, codes, starts, ends, np.searchsorted(starts, offsets))
