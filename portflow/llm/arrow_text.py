"""Whole-batch text primitives over Arrow buffers.

Operators that look at every word of a corpus work on the byte buffer of an
Arrow column with numpy, so a batch costs a few array passes and no Python
object per word. Words are maximal runs of bytes other than blank, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def row_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the bounds of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """All words of a batch: byte spans, hashes, and each row's first word (plus the total at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def room(self) -> np.ndarray:
        """How many words each word's row has from that word on."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.start))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    steps = np.full(size, _STEP)
    inverse = np.full(size, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    steps[0] = inverse[0] = 1
    return np.cumprod(steps), np.cumprod(inverse)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, "right")))
        a, size = start[i], int(end[j - 1] - start[i])
        up, down = _powers(_BLOCK) if size <= _BLOCK else _powers(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[a:a + size]] * up[:size], out=total[1:])
        s = start[i:j] - a
        out[i:j] = (total[end[i:j] - a] - total[s]) * down[s]
        i = j
    return mix(out)


def find_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Find and hash the words of all texts of a batch; no word crosses from one text to the next.

    With ``kinds``, a number per byte, words are runs of one kind other than 0.
    """
    kinds = (~_BLANK[data]).view(np.uint8) if kinds is None else kinds
    first, last = kinds > 0, kinds > 0
    change = kinds[1:] != kinds[:-1]
    rows = bounds[:-1] < bounds[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds[:-1][rows]] = cut[bounds[1:][rows]] = True
    first[1:] &= change | cut[1:-1]
    last[:-1] &= change | cut[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring values, by its first value; runs may cross rows."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * _STEP + hashes[j:j + n]
    return mix(out)


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """An Arrow binary column whose rows are the bytes of ``values`` between neighbouring cuts."""
    at = (np.asarray(cuts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind) -> np.ndarray:
    """The values of all rows of a binary column in a row; null rows have none."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)
