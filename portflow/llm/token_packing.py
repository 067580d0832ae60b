"""Packing of tokenised documents into fixed-length training rows.

Documents longer than a row are split losslessly. The pieces are packed by
best-fit decreasing: the longest piece first, each into the row whose free
space fits it most tightly. A segment tree over capacities finds that row in
logarithmic time. Every task packs its own documents in groups of a bounded
number of tokens, so memory is bounded and nothing is shuffled; only the last
rows of a group can stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import binaries, row_slices
from portflow.llm.token_parts import PartEncoder, default_model

GROUP_TOKENS = 4 << 20
SCHEMA = ("tokens binary, positions binary, n_tokens int, cu_seqlens array<int>, doc_ids array<long>, "
          "doc_offsets array<long>")


class CapacityTree:
    """Open rows by free space; finds the smallest free space that is large enough."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space of ``need`` or more, and that space."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The row and the place in it of each piece, and the number of rows. Sizes are 1 to ``length``."""
    row, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, rows = CapacityTree(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at, free = (tree.take(size) if size < length else None) or (rows, length)
        rows += at == rows
        row[i], place[i] = at, length - free
        if free > size:
            tree.put(at, free - size)
    return row, place, rows


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[PartEncoder, type]:
    kind = np.uint32
    encoder = PartEncoder(path, lambda ids: np.array(ids, kind).tobytes())
    if encoder.model.get_piece_size() <= 1 << 16:
        kind = np.uint16
    return encoder, kind


def _pack(ids: list, texts: list[np.ndarray], length: int, pad: int) -> pa.RecordBatch:
    """Pack one group of documents."""
    sizes = np.array([len(t) for t in texts])
    pieces = -(-sizes // length)
    doc = np.repeat(np.arange(len(texts)), pieces)
    offset = length * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(sizes[doc] - offset, length)
    row, place, rows = best_fit_decreasing(size, length)
    tokens = np.full(rows * length, pad, texts[0].dtype)
    positions = np.zeros(rows * length, np.uint16 if length <= 1 << 16 else np.uint32)
    count = np.arange(length, dtype=positions.dtype)
    start = row * length + place
    for d, o, n, s in zip(doc.tolist(), offset.tolist(), size.tolist(), start.tolist()):
        tokens[s:s + n] = texts[d][o:o + n]
        positions[s:s + n] = count[:n]
    order = np.argsort(start)
    row, ends = row[order], (place + size)[order]
    first = np.searchsorted(row, np.arange(rows + 1))
    used = ends[first[1:] - 1]
    bounds = pa.array(first, pa.int32())
    return pa.RecordBatch.from_arrays(
        [binaries(tokens, length * np.arange(rows + 1)), binaries(positions, length * np.arange(rows + 1)), pa.array(used, pa.int32()),
         pa.ListArray.from_arrays(pa.array(first + np.arange(rows + 1), pa.int32()), pa.array(np.insert(ends, first[:-1], 0), pa.int32())),
         pa.ListArray.from_arrays(bounds, pa.array([ids[d] for d in doc[order].tolist()], pa.int64())),
         pa.ListArray.from_arrays(bounds, pa.array(offset[order], pa.int64()))],
        ["tokens", "positions", "n_tokens", "cu_seqlens", "doc_ids", "doc_offsets"])


def _pack_batches(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int, pad: int) -> Iterator[pa.RecordBatch]:
    encoder, kind = _encoder(path)
    close = np.array([end], kind).tobytes()
    ids, texts, held = [], [], 0
    for batch in batches:
        for part in row_slices(batch):
            for doc, parts in zip(part.column("id").to_pylist(), encoder(part.column("text").to_pylist())):
                if parts:
                    ids.append(doc)
                    texts.append(np.frombuffer(b"".join(parts) + close, kind))
                    held += len(texts[-1])
                if held >= GROUP_TOKENS:
                    yield _pack(ids, texts, length, pad)
                    ids, texts, held = [], [], 0
    if texts:
        yield _pack(ids, texts, length, pad)


def pack_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 2048,
                model: str | None = None, end: int = 2, pad: int = 0) -> DataFrame:
    """Tokenise ``docs`` and pack them into rows of ``length`` token ids.

    Each result row is one row of the id matrix:

    * ``tokens``: ``length`` little-endian ids, of 16 bits if the vocabulary fits and
      32 otherwise; ``pad`` fills what is left
    * ``positions``: for each token its place in its segment, starting from 0 again at
      each segment; 16 bits up to a length of 65,536 and 32 beyond
    * ``n_tokens``: tokens before the padding
    * ``cu_seqlens``: cumulative lengths of the segments, from 0 to ``n_tokens``
    * ``doc_ids``, ``doc_offsets``: each segment's document and its first token there

    ``end`` follows every document. Null and empty texts have no segment. Ids may be
    null or repeat; other columns are not read. ``model`` is the path of a
    SentencePiece model that every executor can read.
    """
    if length < 1:
        raise ValueError("a row has one token at least")
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_pack_batches, path=model or default_model(), length=length, end=end, pad=pad), SCHEMA)
