"""The trie of conversation prefixes, for conversations put together from stored turns.

A rebuilt conversation begins with the first turns of one conversation and goes
on with later turns of another. Its texts are never put together. Every turn has
a SHA-256 digest of its role and text, and a run of turns has a fingerprint: its
length n and a hash in which each turn's digest is multiplied by a power of a
fixed number, modulo a prime of 127 bits. Fingerprints are a monoid:
``(m, g) * (n, h) = (m + n, g * base**n + h)``. So the fingerprint of any rebuilt
prefix follows from those of stored prefixes.

Prefixes with equal fingerprints form a node. It is verified by the digests of
their last turns: if these agree, so do the fingerprints one turn earlier, and
with them, by induction, all turns before. Otherwise the base is changed.

Totals over a node's subtree are sums over its members: every node below it
belongs to its smallest member alone, so each conversation adds what it owns
below that depth. No level-by-level climb is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.session import checkpoint_root

PRIME = 2**127 - 1
_IDS_PER_CHUNK = 4096
_TURNS = "conv_id long, part int, position long, print binary, digest_1 long, digest_2 long, n_bytes long, bytes_so_far long"


def _packed(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _number(print_: bytes | None) -> int:
    return int.from_bytes(print_ or b"", "big")


def _turn_value(digest_1: int, digest_2: int) -> int:
    return ((digest_1 & 2**64 - 1) << 64 | digest_2 & 2**64 - 1) + 1


def _scan_turns(batches: Iterator[pa.RecordBatch], base: int, prime: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of all prefixes that start and end in this partition; its rows are in order."""
    part, current, position, value, size = TaskContext.get().partitionId(), None, 0, 0, 0
    names, types = zip(*(c.split() for c in _TURNS.split(", ")))
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for n, t in zip(names, types)])
    for batch in batches:
        rows = []
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                current, position, value, size = conv, 0, 0, 0
            role, text = role.encode(), text.encode()
            digest = hashlib.sha256(b"%d:%b%b" % (len(role), role, text)).digest()
            pair = int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:16], "big", signed=True)
            position, value, size = position + 1, (value * base + _turn_value(*pair)) % prime, size + len(text)
            rows.append((conv, part, position, _packed(value), *pair, len(text), size))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def stored_prefixes(turns: DataFrame, base: int, prime: int = PRIME) -> DataFrame:
    """Position, fingerprint, digest and bytes of each turn, in the order of ``turn`` (null first), then role and text.

    A conversation of any length is spread over partitions, each of which works out
    its own part; what comes before a part is then combined with it.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    local = (turns.repartitionByRange("conv_id", F.asc_nulls_first("turn")).sortWithinPartitions("conv_id", *order)
             .select("conv_id", "role", "text").mapInArrow(partial(_scan_turns, base=base, prime=prime), _TURNS).checkpoint())
    ends = local.groupBy("conv_id", "part").agg(F.max(F.struct("position", "print", "bytes_so_far")).alias("end"))
    spread = (ends.groupBy("conv_id").agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct("part", "end.*"))).alias("ends"))
              .where("n > 1"))  # two such conversations a partition at most

    @F.pandas_udf("array<struct<part: int, turns: long, head: binary, bytes: long>>")
    def heads(parts: pd.Series) -> pd.Series:
        out = []
        for ends in parts:
            n, value, size, before = 0, 0, 0, []
            for end in ends:
                before.append({"part": end["part"], "turns": n, "head": _packed(value), "bytes": size})
                n, size = n + end["position"], size + end["bytes_so_far"]
                value = (value * pow(base, end["position"], prime) + _number(end["print"])) % prime
            out.append(before)
        return pd.Series(out)

    before = spread.select("conv_id", F.inline(heads("ends")))
    joined = local.join(F.broadcast(before), ["conv_id", "part"], "left")
    whole = F.when(F.col("turns") > 0, _combined(base, prime)("head", "print", F.lit(b""), "position")).otherwise(F.col("print"))
    return joined.select("conv_id", (F.col("position") + F.coalesce("turns", F.lit(0))).alias("position"), whole.alias("print"),
                         "digest_1", "digest_2", "n_bytes", (F.col("bytes_so_far") + F.coalesce("bytes", F.lit(0))).alias("bytes_so_far"))


def _combined(base: int, prime: int):
    """``head`` followed by the last ``n`` turns of ``own``, which has ``cut`` before them."""

    @F.pandas_udf("binary")
    def combine(head: pd.Series, own: pd.Series, cut: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(k) else _packed(((_number(h) - _number(c)) * pow(base, int(k), prime) + _number(o)) % prime)
                          for h, o, c, k in zip(head, own, cut, n)], dtype=object)

    return combine


def rebuilt_prefixes(prefixes: DataFrame, plan: DataFrame, base: int, prime: int = PRIME) -> DataFrame:
    """One row per conversation of ``plan`` and depth, from 0 to its number of turns ``n_turns``.

    ``plan`` has ``conv_id``, ``head_id`` and ``n_head``: the first ``n_head`` turns come
    from ``head_id`` and the rest are the conversation's own turns after its first ``n_head``.
    """
    of_head = prefixes.withColumnRenamed("conv_id", "head_id")
    heads = plan.join(of_head, "head_id").where(F.col("position") <= F.col("n_head")).drop("head_id", "n_head")
    end = heads.groupBy("conv_id").agg(F.max(F.struct("position", "print", "bytes_so_far")).alias("head"))
    cut = F.max(F.when(F.col("position") <= F.col("n_head"), F.struct("position", "print", "bytes_so_far"))).alias("cut")
    own = prefixes.join(plan, "conv_id")
    total = own.groupBy("conv_id").agg(cut, F.max("position").alias("own_turns"), F.max("bytes_so_far").alias("own_bytes"))
    zero = F.lit(0).cast("long")
    frame = (plan.join(total, "conv_id", "left").join(end, "conv_id", "left")
             .select("conv_id", "n_head", F.col("head.print").alias("head"), F.col("cut.print").alias("cut"),
                     F.coalesce("head.position", zero).alias("head_turns"), F.coalesce("head.bytes_so_far", zero).alias("head_bytes"),
                     F.coalesce("cut.bytes_so_far", zero).alias("cut_bytes"), F.coalesce("own_turns", zero).alias("own_turns"),
                     F.coalesce("own_bytes", zero).alias("own_bytes"))
             .withColumn("n_turns", F.col("head_turns") + F.greatest(F.col("own_turns") - F.col("n_head"), zero))
             .withColumn("all_bytes", F.col("head_bytes") + F.col("own_bytes") - F.col("cut_bytes")).checkpoint())
    late = F.col("position") - F.col("n_head")
    tails = (prefixes.join(frame, "conv_id").where(late > 0)
             .select("conv_id", (F.col("head_turns") + late).alias("depth"), _combined(base, prime)("head", "print", "cut", late).alias("print"),
                     "digest_1", "digest_2", (F.col("head_bytes") + F.col("bytes_so_far") - F.col("cut_bytes") - F.col("n_bytes")).alias("bytes_before"),
                     "n_turns", "all_bytes"))
    heads = (heads.join(frame.select("conv_id", "n_turns", "all_bytes"), "conv_id")
             .select("conv_id", F.col("position").alias("depth"), "print", "digest_1", "digest_2",
                     (F.col("bytes_so_far") - F.col("n_bytes")).alias("bytes_before"), "n_turns", "all_bytes"))
    roots = frame.select("conv_id", zero.alias("depth"), F.lit(_packed(0)).alias("print"), zero.alias("digest_1"), zero.alias("digest_2"),
                         zero.alias("bytes_before"), "n_turns", "all_bytes")
    return roots.unionByName(heads).unionByName(tails)


def _hash_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks of ids; a partition's rows are in order of node and chunk."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, print_, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (depth, print_) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, print_), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ((), (), ()), (pa.int64(), pa.binary(), pa.string()))],
                                         ["depth", "print", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_pydict({"depth": [node[0]], "print": [node[1]], "ends_sha256": [digest.hexdigest()]})


def ends_digest(members: DataFrame) -> DataFrame:
    """Per node a SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Ids are first joined in chunks of at most 4,096, so a node where very many
    conversations end sends few rows to the task that hashes them in order.
    """
    chunk = F.floor(F.col("conv_id") / _IDS_PER_CHUNK).alias("chunk")
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")))
    return (members.where("depth = n_turns").groupBy("depth", "print", chunk).agg(ids.alias("ids"))
            .repartition("depth", "print").sortWithinPartitions("depth", "print", "chunk").select("depth", "print", "ids")
            .mapInArrow(_hash_sorted, "depth long, print binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, plan: DataFrame | None = None, prime: int = PRIME) -> DataFrame:
    """All nodes of the trie of rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is
    empty, rows with a null ``conv_id`` are left out, equal turn numbers are ordered
    by role and text, and repeated rows are turns of their own. ``plan`` names each
    conversation's parts (see ``rebuilt_prefixes``), one row per ``conv_id``; without
    it, conversations are as stored. Other columns are not read. No row for empty tables.

    One row per distinct sequence of first turns, from the empty one at depth 0:
    ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id`` (null at depth 0), ``n_convs`` that start with it,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (over its subtree, the UTF-8 bytes of each node's last
    text times its ``n_convs`` less one) and ``ends_sha256`` (see ``ends_digest``).
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                                      F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if plan is None:
        plan = turns.select("conv_id", F.col("conv_id").alias("head_id"), F.lit(0).cast("long").alias("n_head")).distinct()
    for attempt in count(1):
        base = _number(hashlib.sha256(b"%d" % attempt).digest()[:15]) % prime
        members = rebuilt_prefixes(stored_prefixes(turns, base, prime), plan, base, prime).checkpoint()
        nodes = members.groupBy("depth", "print").agg(
            F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("longest"), F.min("bytes_before").alias("bytes_before"),
            *[f(c).alias(f"{name}_{c}") for c in ("digest_1", "digest_2") for name, f in (("min", F.min), ("max", F.max))]).checkpoint()
        if nodes.where("min_digest_1 <> max_digest_1 or min_digest_2 <> max_digest_2").isEmpty():
            break

    inverse = pow(base, -1, prime)

    @F.pandas_udf("binary")
    def parent(print_: pd.Series, digest_1: pd.Series, digest_2: pd.Series) -> pd.Series:
        return pd.Series([_packed((_number(p) - _turn_value(int(a), int(b))) * inverse % prime) for p, a, b in zip(print_, digest_1, digest_2)], dtype=object)

    # A conversation's own nodes, those whose smallest member it is, follow each other from one depth to its end.
    owned = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "print", "min_digest_1", "min_digest_2", "bytes_before")).alias("top"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    above = nodes.select(F.col("depth").alias("_depth"), F.col("print").alias("_print"), F.col("conv_id").alias("above"))
    owned = (owned.select("conv_id", "leaf", F.col("top.depth").alias("since"), F.col("top.bytes_before").alias("bytes_above"),
                          parent("top.print", "top.min_digest_1", "top.min_digest_2").alias("top_parent"))
             .join(above, (F.col("since") - 1 == F.col("_depth")) & (F.col("top_parent") == F.col("_print")), "left")
             .select("conv_id", "leaf", "since", "bytes_above", "above"))
    rows = members.join(owned, "conv_id", "left")
    shared = F.col("all_bytes") - F.col("bytes_before")
    first = F.col("all_bytes") - F.greatest("bytes_before", "bytes_above")
    child = (F.col("since") <= F.col("depth") + 1) & (F.col("depth") < F.col("n_turns"))
    parent_id = F.when(F.col("since") < F.col("depth"), F.col("conv_id")).otherwise(F.col("above"))
    trie = rows.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"), F.min_by(parent_id, "conv_id").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count(F.when(child, 1)).alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"),
        F.sum(shared - F.when(F.col("since").isNotNull(), first).otherwise(0)).alias("saved_tokens"))
    return (trie.join(ends_digest(members), ["depth", "print"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
