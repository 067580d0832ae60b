"""Exact ranked search by terms over hashed max-sketches.

A sketch has a power of two of cells, several for each distinct term of its
document. A term falls into one cell by its hash, and a cell keeps the greatest
number of occurrences of its terms. As a term's impact grows with its
occurrences, reading a query's cells never gives less than the document's score.

A search first bounds all documents that way, many queries and documents at a
time. Several times as many documents as asked for, those with the highest bounds,
are then scored exactly from their texts, which gives each query a score that its
last result must reach. Every document whose bound reaches it is scored too, and no
other can be a result. Most cells are empty, so that few terms share one and few
bounds are much too high; empty cells cost next to nothing once compressed.

The index is built in one pass over the texts and serves any queries. Terms are
compared by 64-bit hashes when they are counted, and as text when scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.llm.arrow_text import binaries, find_words, hash_spans, row_slices, text_bytes
from portflow.session import work_dir

CELLS_PER_TERM = 16
AHEAD = 10  # times as many documents as asked for are scored first
FULL_CELL = 255  # stands for as many occurrences or more
BLOCK_TERMS = 500_000  # of queries that are looked up together, about 16 MB
_INDEX = "doc_id long, n_terms long, sketch binary, term long, n_docs long, kind string"
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_KEPT_COUNTS = 1 << 21
_IS_TERM = np.zeros(256, np.uint8)
_IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased."""
    return _TERM.findall((text or "").encode().lower())


def term_hashes(terms: list[bytes]) -> np.ndarray:
    """The hashes that the index has for these terms."""
    ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
    return hash_spans(np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends)


def impact(occurrences: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document count for, from 0 to a million."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * length_factor)


def length_factor(n_terms, n_docs: int, all_terms: int):
    """The saturation of a document with ``n_terms``, 100 for one of average length."""
    return 100 - 25 + 25 * n_terms * n_docs // max(all_terms, 1)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: documents with their sketches, and terms with the documents that hold them."""
    hashes, counts, held = [], [], 0

    def rows(doc, n_terms, sketch, term, n_docs) -> pa.RecordBatch:
        kind = "terms" if doc is None else "documents"
        size = len(term if doc is None else doc)
        columns = [(doc, pa.int64()), (n_terms, pa.int64()), (sketch, pa.binary()), (term, pa.int64()), (n_docs, pa.int64())]
        return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in columns]
                                          + [pa.array([kind] * size)], ["doc_id", "n_terms", "sketch", "term", "n_docs", "kind"])

    def counted() -> tuple[np.ndarray, np.ndarray]:
        term, at = np.unique(np.concatenate(hashes), return_inverse=True)
        return term, np.bincount(at, np.concatenate(counts), len(term)).astype(np.int64)

    for batch in batches:
        for part in row_slices(batch):
            data, bounds = text_bytes(part.column("text"))
            words = find_words(_LOWER[data], bounds, _IS_TERM[data])
            order = np.lexsort((words.hash, words.rows()))
            row, term = words.rows()[order], words.hash[order]
            first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])[:len(row)])
            times = np.diff(np.append(first, len(row)))
            row, term = row[first], term[first]
            distinct = np.bincount(row, minlength=part.num_rows)
            cells = np.where(distinct > 0, 1 << np.ceil(np.log2(np.maximum(distinct * CELLS_PER_TERM, 1))).astype(np.int64), 0)
            starts = np.concatenate([[0], np.cumsum(cells)])
            sketch = np.zeros(starts[-1], np.uint8)
            cell = starts[row] + (term & (np.maximum(cells, 1) - 1).astype(np.uint64)[row]).astype(np.int64)
            np.maximum.at(sketch, cell, np.minimum(times, FULL_CELL).astype(np.uint8))
            yield rows(part.column("doc_id"), np.diff(words.offsets), binaries(sketch, starts), None, None)
            unique, n = np.unique(term, return_counts=True)
            hashes.append(unique)
            counts.append(n)
            held += len(unique)
            if held > _KEPT_COUNTS:
                term, n = counted()
                hashes, counts, held = [term], [n], len(term)
                if held > _KEPT_COUNTS // 2:
                    yield rows(None, None, None, term.view(np.int64), n)
                    hashes, counts, held = [], [], 0
    if hashes:
        term, n = counted()
        yield rows(None, None, None, term.view(np.int64), n)


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the index of all rows of ``docs`` below ``path``, a new folder."""
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .mapInArrow(_sketch_batches, _INDEX)
     .write.option("compression", "zstd").partitionBy("kind").parquet(path))


def read_index(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The rows of an index that stand for ``documents`` or for ``terms``."""
    return spark.read.schema(_INDEX).parquet(path).where(F.col("kind") == kind)


class Queries(NamedTuple):
    """Queries that are looked up together: the hashes and weights of their terms, and where each query's begin."""

    ids: list[int]
    hashes: np.ndarray
    weights: np.ndarray
    starts: list[int]


def _bound_batches(batches: Iterator[pa.RecordBatch], queries: Queries, n_docs: int, all_terms: int, k: int,
                   least: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Upper bounds of scores: each batch's ``k`` highest of a query, or all that reach the query's ``least``."""
    for batch in batches:
        doc, lengths = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
        sketches, by_size, out = batch.column(2).to_pylist(), defaultdict(list), []
        for i, sketch in enumerate(sketches):
            by_size[len(sketch)].append(i)
        factor = length_factor(lengths, n_docs, all_terms)
        for cells, rows in by_size.items():
            cell = (queries.hashes & np.uint64(cells - 1)).astype(np.int64)
            step = max(1, (8 << 20) // cells)
            for at in range(0, len(rows), step):
                some = np.array(rows[at:at + step])
                table = np.frombuffer(b"".join(sketches[i] for i in some), np.uint8).reshape(len(some), cells).T
                used, place = np.unique(cell, return_inverse=True)
                table = table[used]
                impacts, filled = np.zeros(table.shape), np.nonzero(table)
                times = table[filled].astype(np.int64)
                impacts[filled] = np.where(times == FULL_CELL, 1_000_000, impact(times, factor[some][filled[1]]))
                for q, (a, b) in enumerate(zip(queries.starts, queries.starts[1:])):
                    bound = queries.weights[a:b] @ impacts[place[a:b]]
                    good = np.flatnonzero(bound >= max(1, least[q]) if least is not None else bound > 0)
                    if least is None and len(good) > k:
                        good = good[np.argpartition(-bound[good], k - 1)[:k]]
                    if len(good):
                        out.append((np.full(len(good), q), doc[some[good]], bound[good].astype(np.int64)))
        if out:
            query, docs, bounds = map(np.concatenate, zip(*out))
            if least is None:  # the best of all sizes together
                order = np.lexsort((-bounds, query))
                nth = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[nth < k]
                query, docs, bounds = query[order], docs[order], bounds[order]
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(docs, pa.int64()), pa.array(bounds, pa.int64())],
                                             ["query", "doc_id", "bound"])


def best_of(rows: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group; a large group is first thinned out in many tasks."""
    part = Window.partitionBy(group, F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy(group).orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k))


def _score_batches(batches: Iterator[pa.RecordBatch], texts: list[list[tuple[bytes, int]]], n_docs: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, queries in zip(*(c.to_pylist() for c in batch.columns)):
            found = terms_of(text)
            times, factor, known = Counter(found), int(length_factor(len(found), n_docs, all_terms)), {}
            for q in queries:
                score = 0
                for term, weight in texts[q]:
                    if term in times:
                        if term not in known:
                            known[term] = 1_000_000_000 * times[term] // (1000 * times[term] + 12 * factor)
                        score += weight * known[term]
                out.append((q, doc, score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])


def _search_block(spark: SparkSession, docs: DataFrame, index: str, block: list[tuple[int, list[bytes]]], totals: tuple[int, int], k: int) -> DataFrame:
    vocabulary = sorted(set().union(*(terms for _, terms in block)))
    hashes = term_hashes(vocabulary)
    wanted = spark.createDataFrame(pd.DataFrame({"term": hashes.view(np.int64)}), "term long")
    counts = read_index(spark, index, "terms").select("term", "n_docs").join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n_docs").alias("n"))
    held = {r.term: r.n for r in counts.collect()}
    weight = {t: math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * held.get(h, 0) + 1))) for t, h in zip(vocabulary, hashes.view(np.int64).tolist())}
    hash_of, repeats = dict(zip(vocabulary, hashes)), [Counter(terms) for _, terms in block]
    weighed = [[(t, n * weight[t]) for t, n in c.items()] for c in repeats]
    queries = Queries([i for i, _ in block], np.array([hash_of[t] for c in repeats for t in c], np.uint64),
                      np.array([w for q in weighed for _, w in q], np.float64), np.cumsum([0, *map(len, repeats)]).tolist())

    sketches = read_index(spark, index, "documents").where("n_terms > 0 and doc_id is not null").select("doc_id", "n_terms", "sketch")
    texts = docs.where("doc_id is not null")

    def bounds(least: np.ndarray | None) -> DataFrame:
        return sketches.mapInArrow(partial(_bound_batches, queries=queries, n_docs=totals[0], all_terms=totals[1], k=AHEAD * k, least=least),
                                   "query int, doc_id long, bound long")

    def scores(pairs: DataFrame) -> DataFrame:
        asked = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
        scored = texts.join(asked, "doc_id").select("doc_id", "text", "queries").mapInArrow(
            partial(_score_batches, texts=weighed, n_docs=totals[0], all_terms=totals[1]), "query int, doc_id long, score long")
        return scored.groupBy("query", "doc_id").agg(F.max("score").alias("score"))  # a repeated document counts once

    order = [F.desc("score"), F.asc("doc_id")]
    first = scores(best_of(bounds(None), "query", [F.desc("bound"), F.asc("doc_id")], AHEAD * k)).checkpoint()
    least = np.zeros(len(block), np.int64)
    for row in best_of(first, "query", order, k).groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k).collect():
        least[row.query] = row.least
    rest = bounds(least).join(first.select("query", "doc_id"), ["query", "doc_id"], "left_anti")
    found = best_of(first.unionByName(scores(rest)).where("score > 0"), "query", order, k)
    names = spark.createDataFrame(pd.DataFrame({"query": range(len(block)), "item_id": queries.ids}), "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
           index: str | None = None) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``, and is read by the driver in blocks of
    bounded size; its repeated rows are one query. ``index`` is a folder that
    ``build_index`` wrote for the same documents; without it, one is built. Equal
    scores rank by ascending ``doc_id``. Null texts have no terms. Documents without
    an id count in the statistics but are never found; of documents with the same id
    the best one counts. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    if index is None:
        index = f"{work_dir(spark, 'lexical_search')}/index"
        build_index(docs, index)
    total = read_index(spark, index, "documents").where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    blocks, size = [[]], 0
    for row in queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().toLocalIterator():
        terms = terms_of(row.text)
        if terms and total[0]:
            if size + len(terms) > BLOCK_TERMS and blocks[-1]:
                blocks.append([])
                size = 0
            blocks[-1].append((row.item_id, terms))
            size += len(terms)
    found = [_search_block(spark, docs, index, block, tuple(total), k) for block in blocks if block]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
