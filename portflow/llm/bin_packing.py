"""Packing of all documents into as few fixed-length training sequences as possible.

Sequences are filled one at a time by minimum bin slack: the longest piece left
is joined by the combination of other lengths that leaves the least room. A
bitset holds all sums that the lengths left can reach, so that combination is
found by subset-sum dynamic programming.

Pieces of equal length are interchangeable. The plan is therefore made from the
number of pieces of each length, a table no longer than a sequence however many
documents there are, and a combination is used as often as its lengths last.
Each piece then finds its place from its length and its rank among the pieces of
that length. Spark counts and ranks; no piece passes through the driver.
"""

from __future__ import annotations

import os
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from portflow.llm.arrow_text import row_slices
from portflow.llm.part_memory import PartMemory
from portflow.session import work_dir

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# One row per input partition and length, about 32 bytes each.
MAX_BROADCAST_COUNTS = 1_000_000
_PIECES = "doc_id long, piece int, start long, length int, tokens binary, part int, nth long"


def fullest_combination(counts: Mapping[int, int], capacity: int) -> Counter:
    """Lengths, each used at most ``counts`` times, whose sum is the greatest within ``capacity``.

    Among equally full combinations one of long pieces is taken, as short ones are
    easier to place later.
    """
    reached, steps, within = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], capacity // length), 1
        while left and not reached >> capacity:
            n = min(left, bundle)
            steps.append((length, n, reached))
            reached |= reached << n * length & within
            left, bundle = left - n, 2 * bundle
    used, total = Counter(), reached.bit_length() - 1
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            used[length] += n
            total -= n * length
    return used


class Plan(NamedTuple):
    """Runs of pieces of equal length that fill the same place of successive sequences, by length and rank."""

    length: np.ndarray
    rank: np.ndarray  # of the run's first piece among all pieces of its length
    each: np.ndarray  # pieces of the run in one sequence
    sequence: np.ndarray  # of the run's first piece
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece."""
        wide = int(max(self.rank.max(initial=0), rank.max(initial=0))) + 1
        run = np.searchsorted(self.length * wide + self.rank, length * wide + rank, "right") - 1
        nth = rank - self.rank[run]
        return self.sequence[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * length


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts`` pieces of each length from 1 to ``capacity``."""
    left, used, runs, sequences = {n: c for n, c in counts.items() if c}, Counter(), [], 0
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if n <= capacity - longest}
        chosen = fullest_combination(others, capacity - longest)
        chosen[longest] += 1
        times, offset = min(left[n] // each for n, each in chosen.items()), 0
        for n, each in chosen.items():
            runs.append((n, used[n], each, sequences, offset))
            offset += n * each
            used[n] += times * each
            left[n] -= times * each
            if not left[n]:
                del left[n]
        sequences += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns, n_sequences=sequences)


class _PlainWords:
    """Encodes words of small Latin letters, with or without punctuation after them, all in one go.

    Most parts of a text are such words. The tokenizer's normaliser would leave them alone, and its
    splitter would only part the letters from the punctuation. Both cost more than the model itself,
    so these words go to the model alone, spelled in its alphabet and parted by blanks. A model that
    doesn't mark the last token of a word can't be used this way; then no word is plain.
    """

    _LETTER, _MARK, _OTHER = 1, 2, 3
    _LINE = 512  # words; longer lines take more time a word

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = Split(" ", "removed")
        suffix, vocabulary = tokenizer.model.end_of_word_suffix, tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.kind = np.full(256, self._OTHER, np.uint8)
        self.kind[[*string.punctuation.encode()]] = self._MARK
        # ß to ÿ without the division sign: a first byte of C3 and a second one that no other letter with it has.
        self.kind[[*string.ascii_lowercase.encode(), 0xC3, *range(0x9F, 0xB7), *range(0xB8, 0xC0)]] = self._LETTER
        self.kind[[*b" \n"]] = 0
        # Before each byte a place for a blank; a byte beyond ASCII is spelled as a letter of two bytes.
        self.spelling = np.zeros((256, 3), np.uint8)
        self.spelling[:, 0], self.spelling[:, 1] = ord(" "), np.arange(256)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        for letter in map(chr, range(0xDF, 0x100)):
            spelled = as_bytes.pre_tokenize_str(letter)[0][0]
            self.spelling[[*letter.encode()], 1:] = [[*c.encode()] for c in spelled]

    def __call__(self, parts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Which parts are plain, and the ids of those."""
        if not parts or not self.closes.any():
            return np.zeros(len(parts), bool), []
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        size = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        kind = self.kind[data]
        before = np.append(np.uint8(0), kind[:-1])
        odd = (kind == self._OTHER) | (kind == self._LETTER) & (before == self._MARK) | (kind == self._MARK) & (before == 0)
        plain = ~np.logical_or.reduceat(odd, np.cumsum(size) - size)
        if not plain.any():
            return plain, []
        taken = np.repeat(plain, size)
        data, size = data[taken], size[plain]
        ends = np.cumsum(size)
        data[ends[self._LINE - 1::self._LINE] - 1] = ord("\n")
        marked = (kind == self._MARK)[taken] & (before == self._LETTER)[taken]
        spelled = self.spelling[data][np.stack([marked, np.ones(len(data), bool), data > 0x7F], axis=1)]
        lines = self.tokenizer.encode_batch_fast(spelled.tobytes().decode().split("\n"), add_special_tokens=False)
        ids = np.concatenate([np.array(line.ids, "<u4") for line in lines])
        words = np.cumsum(1 + np.add.reduceat(marked, ends - size, dtype=np.int64))
        cuts = [0, *(4 * np.flatnonzero(self.closes[ids])[words - 1] + 4).tolist()]
        packed = ids.tobytes()
        return plain, [packed[a:b] for a, b in pairwise(cuts)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PartMemory:
    """Ids of the parts between white space, which no token of this kind of model crosses."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    plain_words = _PlainWords(tokenizer)

    def encode(parts: list[bytes]) -> list[bytes]:
        plain, found = plain_words(parts)
        texts = [p.decode() for p in compress(parts, ~plain)]
        words, others = iter(found), iter(tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        return [next(words) if p else np.array(next(others).ids, "<u4").tobytes() for p in plain.tolist()]

    return PartMemory(encode)


def split_words(text: str | None) -> list[bytes]:
    """The parts of a text between white space. Capitals don't matter to the model, but do to special tokens."""
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


def _cut_batches(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder, close, part = _encoder(path), np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
    seen = [0] * (capacity + 1)
    names = [c.split()[0] for c in _PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
    for batch in batches:
        for rows in row_slices(batch):
            out = []
            for doc, words in zip(rows.column("doc_id").to_pylist(), encoder([split_words(t) for t in rows.column("text").to_pylist()])):
                ids = b"".join(words) + close
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    tokens = ids[at:at + 4 * capacity]
                    size = len(tokens) // 4
                    out.append((doc, piece, at // 4, size, tokens, part, seen[size]))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def pack_sequences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048,
                   tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """Tokenise ``docs`` and place all of them in sequences of at most ``capacity`` ids.

    One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``tokens`` (its ids, little-endian, 32
    bits each), ``sequence_id`` (from 0) and ``offset``, its place there. The pieces
    of a sequence follow each other without gaps from offset 0.

    ``end`` follows every document, so null and empty texts have a piece of one id.
    Only documents longer than a sequence are cut. Ids may be null or repeat; other
    columns are not read. ``tokenizer`` is a file that every executor can read; by
    default it lies in the folder that TOKENIZER_DIR names. It must be a byte-level
    model that treats white space, runs of letters and runs of punctuation on their
    own and ignores capitals. Empty tables give no row.
    """
    if capacity < 1:
        raise ValueError("a sequence has one token at least")
    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession, 'sequences')}/pieces"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .mapInArrow(partial(_cut_batches, path=tokenizer, capacity=capacity, end=end), _PIECES)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)

    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).checkpoint()
    plan = plan_sequences({r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if per_part.count() <= MAX_BROADCAST_COUNTS:
        before = F.broadcast(before)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.place(length.to_numpy(np.int64), rank.to_numpy(np.int64)))))

    placed = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long"), "tokens", "at.sequence_id", "at.offset")
