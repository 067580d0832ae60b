"""Removal of word passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A window repeats if
the same words also stand in a document with a smaller id; every word under a
repeating window goes. Repeats are found by fixed-block anchors:

1. Each document is cut into blocks of ``(window + 1) // 2`` words. Any window
   of a reference document then holds one whole block, so an index of the
   non-overlapping blocks is enough, and every rolling block-long run of words
   is a probe into it.
2. Where a probe meets a block of an earlier document, both documents extend
   the hit: they compare the full windows around it. Neighbouring repeating
   windows merge into maximal repeats.

The index and the probes are partitioned by hash. They travel as packed arrays
of 32-bit keys (64-bit for full windows), grouped by document, so each word
costs a few bytes of shuffle, and a passage shared by any number of documents
costs each of them one key, never a pair. Keys shorter than 64 bits can only
add windows to compare. Full windows are equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import Words, binaries, find_words, mix, row_slices, text_bytes, unpacked, windows

_PACKED = "bucket int, ids binary, counts binary, keys binary"
_ONE = np.uint64(1)


def _pack(bucket: np.ndarray, doc: np.ndarray, key: np.ndarray, kind) -> pa.RecordBatch:
    """Pack keys into one row per bucket, grouped by document inside it; keys of a document come in a row."""
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    bucket, doc, key = bucket[order], doc[order], key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = bucket[1:] != bucket[:-1]
    cuts = np.append(np.flatnonzero(fresh), len(key))
    fresh[1:] |= doc[1:] != doc[:-1]
    runs = np.append(np.flatnonzero(fresh), len(key))
    run_cuts = np.searchsorted(runs, cuts)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]], pa.int32()), binaries(doc[runs[:-1]], run_cuts),
         binaries(np.diff(runs).astype(np.uint32), run_cuts), binaries(key.astype(kind), cuts)],
        ["bucket", "ids", "counts", "keys"])


def _unpack(batches: Iterator[pa.RecordBatch], kind) -> tuple[np.ndarray, np.ndarray]:
    """The document and the key of every entry of a partition."""
    parts = [(np.repeat(unpacked(b.column("ids"), np.int64), unpacked(b.column("counts"), np.uint32)),
              unpacked(b.column("keys"), kind)) for b in batches]
    doc, key = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, kind)), *parts))
    return doc, key


def _slot(values: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each 64-bit hash, by its high bits."""
    return (((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def _read(part: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    return part.column("id").to_numpy(zero_copy_only=False), find_words(*text_bytes(part.column("body")))


def _known(keys: np.ndarray, row: np.ndarray, part: pa.RecordBatch, kind) -> np.ndarray:
    """Which keys their own row's list of found keys holds; found keys lack the lowest bit."""
    found = part.column("found")
    counts = np.array([len(x or b"") for x in found.to_pylist()], np.int64) // np.dtype(kind).itemsize
    owner = np.repeat(np.arange(len(counts)), counts)
    salt = mix(np.arange(part.num_rows, dtype=np.uint64) + _ONE)
    wanted = np.unique(unpacked(found, kind).astype(np.uint64) ^ salt[owner])
    if not len(wanted):
        return np.zeros(len(keys), bool)
    tagged = (keys.astype(kind) >> 1).astype(np.uint64) ^ salt[row]
    at = np.searchsorted(wanted, tagged)
    at[at == len(wanted)] = 0
    return wanted[at] == tagged


def _anchors(batches: Iterator[pa.RecordBatch], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every rolling run of ``block`` words as a probe; those at block bounds are index entries too."""
    for batch in batches:
        for part in row_slices(batch, "body"):
            ids, words = _read(part)
            keys = windows(words.hash, block)
            at = np.flatnonzero(words.room()[:len(keys)] >= block)
            row = words.rows()[at]
            indexed = (at - words.offsets[row]) % block == 0
            yield _pack(_slot(keys[at], buckets), ids[row], keys[at] & ~_ONE | indexed.astype(np.uint64), np.uint32)


def _matches(batches: Iterator[pa.RecordBatch], kind, both: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys of one hash bucket that an earlier document has in the index, packed for their documents.

    With ``both``, the earlier documents get them too.
    """
    doc, key = _unpack(batches, kind)
    bare, indexed = key >> 1, (key & 1).astype(bool)
    order = np.argsort(bare[indexed], kind="stable")
    known, owner = bare[indexed][order], doc[indexed][order]
    if not len(known):
        return
    first = np.flatnonzero(np.append(True, known[1:] != known[:-1]))
    known, earliest = known[first], np.minimum.reduceat(owner, first)
    at = np.searchsorted(known, bare)
    at[at == len(known)] = 0
    hit = (known[at] == bare) & (doc > earliest[at])
    if both:
        latest = np.full(len(known), np.iinfo(np.int64).min)
        np.maximum.at(latest, at[hit], doc[hit])
        hit |= indexed & (doc < latest[at])
    hit = np.flatnonzero(hit)
    hit = hit[np.argsort(doc[hit], kind="stable")]
    if len(hit):
        yield _pack(_slot(mix(doc[hit].view(np.uint64)), buckets), doc[hit], bare[hit], kind)


def _gather(batches: Iterator[pa.RecordBatch], kind) -> Iterator[pa.RecordBatch]:
    """One row per document with all its keys."""
    doc, key = _unpack(batches, kind)
    order = np.argsort(doc, kind="stable")
    doc, key = doc[order], key[order]
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
    for a in range(0, len(first), 10_000):
        cuts = np.append(first, len(doc))[a:a + 10_001]
        yield pa.RecordBatch.from_arrays([pa.array(doc[cuts[:-1]]), binaries(key[cuts[0]:cuts[-1]], cuts - cuts[0])], ["id", "found"])


def _extend(batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The full windows around each anchor that another document shares."""
    for batch in batches:
        for part in row_slices(batch, "body"):
            ids, words = _read(part)
            keys, row = windows(words.hash, block), words.rows()
            hit = _known(keys, row[:len(keys)], part, np.uint32)
            near = np.append(0, np.cumsum(hit))
            full = windows(words.hash, window)
            reach = window - block + 1
            at = np.flatnonzero((near[reach:reach + len(full)] > near[:len(full)]) & (words.room()[:len(full)] >= window))
            if len(at):
                yield _pack(_slot(full[at], buckets), ids[row[at]], full[at] | _ONE, np.uint64)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Merge repeating windows into spans and drop the words under them."""
    for batch in batches:
        for part in row_slices(batch, "body"):
            _, words = _read(part)
            full, row = windows(words.hash, window), words.rows()
            repeats = _known(full, row[:len(full)], part, np.uint64) & (words.room()[:len(full)] >= window)
            depth = np.zeros(len(row) + 1, np.int64)
            depth[:len(full)] += repeats
            depth[window:window + len(full)] -= repeats
            gone = np.cumsum(depth)[:-1] > 0
            edge = np.zeros(len(row) + 1, bool)
            edge[words.offsets] = True
            starts = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
            ends = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
            base = words.offsets[row[starts]] if len(starts) else starts
            spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
            texts = []
            for text, a, b in zip(part.column("body").to_pylist(), words.offsets[:-1], words.offsets[1:]):
                kept = (text or "").encode().split()
                texts.append(b" ".join(compress(kept, ~gone[a:b]) if gone[a:b].any() else kept))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(words.offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.offsets), pa.int32()), spans),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "removed", "text"])


def dedup_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Drop every word under a window of ``window`` words that also stands in a document with a smaller id.

    Returns ``id_column`` (long), ``n_words``, ``removed`` (spans of word numbers,
    end exclusive) and ``text_column`` with the kept words joined by one blank.
    Windows are judged on the input. Other columns of ``docs`` are not read. A
    null or blank text has no words and stays as an empty text. Rows with equal
    ids count as one document: they never remove words from each other. A row
    without an id is kept whole and removes nothing elsewhere.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body"))
    known = rows.where("id is not null")

    def exchange(packed: DataFrame, kind, both: bool) -> DataFrame:
        return (packed.repartitionById(buckets, F.col("bucket"))
                .mapInArrow(partial(_matches, kind=kind, both=both, buckets=buckets), _PACKED)
                .repartitionById(buckets, F.col("bucket")).mapInArrow(partial(_gather, kind=kind), "id long, found binary"))

    anchors = known.mapInArrow(partial(_anchors, block=block, buckets=buckets), _PACKED)
    shared = exchange(anchors, np.uint32, True)
    extended = known.join(shared, "id").mapInArrow(partial(_extend, block=block, window=window, buckets=buckets), _PACKED)
    repeats = exchange(extended, np.uint64, False)
    # The join reads the same shuffled documents as the one before; rows without an id take part in neither.
    matched = known.join(repeats, "id", "left").unionByName(rows.where("id is null").withColumn("found", F.lit(None).cast("binary")))
    cut = matched.mapInArrow(partial(_cut, window=window),
                             "id long, n_words long, removed array<struct<start: long, end: long>>, text string")
    return cut.withColumnsRenamed({"id": id_column, "text": text_column})
