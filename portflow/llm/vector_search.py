"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Vectors are projected to a few random directions, shifted, and ordered along a
Hilbert curve, which keeps neighbours in space close on the curve. One ordering
misses neighbours on the far side of a fold; others, with other directions and
shifts, find them. Each ordering is cut into ranges of equal size, a query sees
its own range and the two beside it, and the windows of all orderings are merged
and ranked again by the exact inner product.

Long vectors have large inner products wherever they point, and would crowd all
others into a corner of the curve. Vectors are therefore indexed in bands of
similar length, and a query searches every band; a small band is seen whole.

The share of the table that a query sees is fixed by the number of ranges, so
recall holds at any size, and more ranges make clustered vectors cheaper. Ranges
too large for a task are dealt to several. Equal vectors are indexed once, with
the smallest ids that have them, so a vector that many rows share is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.session import checkpoint_root

_DIRECTIONS, _BITS = 8, 7
_TASK_ROWS = 16_384
_WHOLE_ROWS = 1024  # bands up to this size are one range


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell (a row of coordinates below 2**bits) on the Hilbert curve.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), on whole columns.
    """
    x = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        side, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            flip = (x[i] & side) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _key_batches(batches: Iterator[pa.RecordBatch], curves: int, longest: dict[int, float], query: bool, seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector's place on every curve of its band, and each query's place on the curves of all bands.

    One more coordinate makes all indexed vectors of a band as long as its ``longest``, and queries
    are stretched to that length; the nearest points then have the largest inner product.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors, bands = _matrix(batch.column("vector")), batch.column("band").to_numpy()
        if not query:
            vectors /= np.array([longest[b] for b in bands.tolist()])[:, None]
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        points = np.hstack([vectors / norm, 0 * norm] if query else [vectors, np.sqrt(np.maximum(0, 1 - norm ** 2))])
        rng = np.random.default_rng(seed)
        for curve in range(curves):
            axes = np.linalg.qr(rng.normal(size=(points.shape[1], min(_DIRECTIONS, points.shape[1]))))[0]
            # Most coordinates of a unit vector lie within four deviations; the rest share the outer cells.
            spread = points @ axes * np.sqrt(points.shape[1] - 1) / 8 + 0.5
            cells = np.clip((spread + rng.uniform(size=axes.shape[1])) / 2 * (1 << _BITS), 0, (1 << _BITS) - 1)
            keys = pa.array(hilbert_keys(cells, _BITS).astype(np.int64))
            for band in [np.full_like(bands, b) for b in longest] if query else [bands]:
                yield pa.RecordBatch.from_arrays([pa.array((band * curves + curve).astype(np.int32)), keys, batch.column("node"), batch.column("vector")],
                                                 ["curve", "key", "node", "vector"])


def _rank(queries: pa.Table, held: pa.Table, keep: int) -> pa.Table:
    """The ``keep`` best vectors of one range for each query that sees it."""
    out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if queries.num_rows and held.num_rows:
        nodes = held.column("node").to_numpy()
        order = np.argsort(nodes)
        nodes, vectors = nodes[order], _matrix(held.column("vector").combine_chunks())[order]
        asked, wanted = queries.column("node").to_numpy(), _matrix(queries.column("vector").combine_chunks())
        parts = []
        for a in range(0, len(asked), 256):
            scores = wanted[a:a + 256] @ vectors.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
            parts.append((np.repeat(asked[a:a + 256], best.shape[1]), nodes[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        out = [np.concatenate(x) for x in zip(*parts)]
    return pa.table(dict(zip(("query", "node", "score"), out)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                       k: int = 20, curves: int = 12, ranges: int = 16, seed: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``, the inner
    product in double precision. Ties go to the smaller id. Rows take no part if
    their id is null or their vector is null, empty, zero, of another length than
    most, or has a null or non-finite component. ``is_query`` may use any column of
    ``vectors``. Ids don't repeat.
    """
    checkpoint_root(vectors.sparkSession)
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & sound)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0))
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                .select(F.col("ids")[0].alias("node"), "vector", "ids").checkpoint())
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(distinct.select("vector", "node"), "vector")
    asked = distinct.join(asking.select("node").distinct(), "node", "left_semi")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # Lengths in a band differ by a factor of 1.4 at most; length 1 is in the middle of one.
    band = F.round(2 * F.greatest(F.lit(-2000.0), F.least(F.lit(2000.0), F.log2(norm)))).cast("int")
    sizes = distinct.groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()
    longest = {r.band: r.longest or 1.0 for r in sizes}
    pieces = 1 + sum(r.n for r in sizes) // (ranges * _TASK_ROWS)

    schema = f"curve int, key long, node long, vector {distinct.schema['vector'].dataType.simpleString()}"
    keyed, sought = (d.select("node", "vector", band.alias("band")).mapInArrow(
        partial(_key_batches, curves=curves, longest=longest, query=q, seed=seed), schema) for d, q in ((distinct, False), (asked, True)))
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges)))
    cut = F.when(F.count("*") > _WHOLE_ROWS, F.percentile_approx("key", shares, 10_000)).otherwise(F.array().cast("array<long>"))
    cuts = F.broadcast(keyed.groupBy("curve").agg(cut.alias("cuts")))  # one row per curve and band
    place = F.size(F.filter("cuts", lambda c: c < F.col("key")))
    spread = F.sequence(F.lit(0), F.lit(pieces - 1))
    own = F.pmod(F.xxhash64("node"), F.lit(pieces)).cast("int")
    held = (keyed.join(cuts, "curve").select("curve", place.alias("range"), own.alias("piece"), F.explode(spread).alias("turn"), "node", "vector"))
    seen = (sought.join(cuts, "curve").select("curve", F.explode(F.sequence(place - 1, place + 1)).alias("range"), own.alias("turn"), "node", "vector")
            .where(F.col("range").between(0, ranges - 1)).withColumn("piece", F.explode(spread)))
    group = ("curve", "range", "piece", "turn")
    merged = (seen.groupBy(*group).cogroup(held.groupBy(*group))
              .applyInArrow(partial(_rank, keep=k + 1), "query long, node long, score double")
              .groupBy("query", "node").agg(F.max("score").alias("score")))

    def best(found: DataFrame, by: str, then: str, n: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("score"), then)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    answers = best(merged, "query", "node", k + 1).join(distinct.select("node", "ids"), "node").select("query", F.explode("ids").alias("id"), "score")
    answers = best(answers, "query", "id", k + 1).select(F.col("query").alias("node"), "id", "score")
    final = asking.select("query_id", "node").join(answers, "node").where(F.col("query_id") != F.col("id"))
    return best(final, "query_id", "id", k).select("query_id", "rank", F.col("id").alias(id_column), "score")
