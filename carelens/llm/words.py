"""Words and word hashes of whole Arrow text columns, without a Python object per word.

A word is a run of characters other than the six ASCII blanks (space and
0x09-0x0D); UTF-8 never uses those bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text (one row at least), to bound working memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most_bytes
        edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64; usual lengths are computed once per process."""
    usual = 1 << 22
    return _powers(base, usual)[:count] if count <= usual else _powers.__wrapped__(base, count)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


class Words:
    """The words of a text column.

    ``data`` holds the bytes of all texts; word i is ``data[starts[i]:ends[i]]``,
    and the words of text d are those from ``first[d]`` to ``first[d + 1]``.
    Null texts have no words. ``apart`` marks the bytes that separate words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, apart: np.ndarray = _BLANK):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer and len(texts) else np.zeros(0, np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        offsets = offsets - offsets[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~apart[data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] |= inside[1:-1][edges]
        stops[edges - 1] |= inside[1:-1][edges - 1]
        self.data = data
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(_BYTE_CODES[self.data], self.starts, self.ends)
