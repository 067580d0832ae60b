"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Bit i of a document's fingerprint is set if more than half of its shingles'
XXH64 hashes have it set. Documents are linked if their fingerprints differ in
at most ``max_distance`` of the 64 bits; linked documents form a group.

Links are found without comparing all pairs. Equal fingerprints first collapse
into one row, so any number of exact copies costs as much as one document. The
fingerprint is then cut into two halves, each with a table of its own. If two
fingerprints differ in d bits or fewer, their first halves lie within
d // 2 bits or their second halves within (d - 1) // 2. Every fingerprint
therefore looks up the small Hamming ball around each of its halves, and the
complete distance decides about each match. All tables here grow with the
documents, so they are joined by sorting; a broadcast would gather them in one process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from portflow.llm.arrow_text import row_slices
from portflow.operators.graph import smallest_reachable
from portflow.session import checkpoint_root

_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes the bits that more than half of it have set; an empty run has none.

    Eight bits are counted at once, one per byte, in blocks too short to overflow a byte.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    blocks = -(-n // 255)
    first = np.cumsum(blocks) - blocks
    start = np.repeat(np.cumsum(n) - n - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, start).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch):
            digests = []
            for text in part.column("text").to_pylist():
                words = (text or "").encode().lower().split()
                runs = (map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle
                        else [b" ".join(words)] if words else [])
                digests.append(b"".join(map(xxh64_digest, runs, repeat(_SEED))))
            hashes = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)
            prints = _majority(hashes, np.array([len(d) // 8 for d in digests], np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` (as a signed long) of every row.

    Words are runs of characters other than ASCII white space, with A-Z lowered.
    Shingles are ``shingle`` words joined by a blank, repeats included. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle=shingle), "id long, fingerprint long")


def _ball(radius: int) -> list[int]:
    """All changes of up to ``radius`` of 32 bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(32), r)]


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(u, v)`` of nodes whose fingerprints differ in 1 to ``max_distance`` bits."""
    halves = F.array(F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    table = prints.select(F.posexplode(halves).alias("half", "key"), F.col("fingerprint").alias("other"), F.col("node").alias("v"))
    radii = (max_distance // 2, (max_distance - 1) // 2)
    balls = F.array(*(F.array(*(F.lit(m).cast("long") for m in _ball(r))) for r in radii))
    # Of two halves that differ, the one without the lowest differing bit looks up the other.
    probes = (prints.select(F.posexplode(halves).alias("half", "own"), "fingerprint", "node")
              .select("half", "own", "fingerprint", "node", F.explode(F.get(balls, F.col("half"))).alias("change"))
              .where(F.col("own").bitwiseAND(F.col("change")).bitwiseAND(-F.col("change")) == 0)
              .select("half", F.col("own").bitwiseXOR(F.col("change")).alias("key"), "fingerprint", F.col("node").alias("u")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return probes.join(table.hint("merge"), ["half", "key"]).where((F.col("u") != F.col("v")) & (distance <= max_distance)).select("u", "v")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                          max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_column``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Null, blank and empty texts share fingerprint 0 and are linked like
    any other. Rows without an id link nothing together; they get the group of
    their fingerprint, or null if no row with an id has it. Other columns of
    ``docs`` are not read.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance is 0 to 7: wider balls cost more than comparing the table")
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    if max_distance:
        reach = smallest_reachable(_links(distinct, max_distance)).withColumnRenamed("u", "node")
        distinct = distinct.join(reach.hint("merge"), "node", "left")
    else:
        distinct = distinct.withColumn("component_id", F.lit(None).cast("long"))
    groups = distinct.select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups.hint("merge"), "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component_id")
