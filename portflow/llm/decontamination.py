"""Benchmark questions inside documents, re-parameterised ones included.

A question may come back with other numbers, names or units. Texts are therefore
compared as templates: numbers, capitalised words and units after numbers become
typed placeholders, all other words are lowered, punctuation is dropped. Windows
of template tokens are hashed and looked up in the benchmark's windows. Where
they match, the placeholders must also be filled consistently: a value that
comes back in the question comes back at the same places in the document, and
different names stay different. Windows with placeholders that break this don't
count; the others do.

Capitals tell names, so a copy in other capitals is another template. Windows of
plain lowered words are therefore looked up as well, and one of an item's windows
is held if either form is. A long enough quote is a leak by itself, however small
a part of its item it is.

The benchmark is the smaller side. It is measured, cut into blocks of a bounded
size, and each block is sent to all tasks, which scan the documents once.
Documents are never shuffled, and a passage that many of them share costs each
of them only its own look-ups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import find_words, hash_spans, mix, row_slices, text_bytes, windows

BLOCK_BYTES = 16 << 20
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds oz "
         "ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day "
         "days week weeks month months year years cent cents dollar dollars euro euros usd eur percent mph kph degree degrees").split()

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_MARKS = mix(np.arange(1, 5, dtype=np.uint64))
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[0x30:0x3A] = 2


class Template(NamedTuple):
    """Template tokens of a batch: kind and own hash of each, its hash as a template, and each row's first token.

    ``words`` has the hash of every lowered word, ``first`` the word that each token starts at, and the number of words at the end.
    """

    kind: np.ndarray
    value: np.ndarray
    token: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer("".join(UNITS).encode(), np.uint8)
    end = np.cumsum([len(u) for u in UNITS])
    return hash_spans(data, np.append(0, end[:-1]), end)


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    kinds = _KIND[data]
    inner = np.flatnonzero((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) + 1
    kinds[inner[(kinds[inner - 1] == 2) & (kinds[inner + 1] == 2)]] = 2  # 3.5 and 1,000 are one number
    return kinds


def templates(texts: pa.Array) -> Template:
    data, bounds = text_bytes(texts)
    kinds = _byte_kinds(data)
    upper = (data >= 0x41) & (data <= 0x5A)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97))
    lowered = data + np.uint8(0x20) * upper
    lowered[accented + 1] += 0x20
    upper[accented] = True
    changed = np.append(lowered != data, [False] * 3)  # of the character after the first one, too
    words = find_words(lowered, bounds, kinds)
    if (data > 0xC3).any() or ((data[:-1] == 0xC3) & (data[1:] == 0x9F)).any():
        # Letters beyond Latin-1 have cases, too, and the capital of ß is SS. This moves bytes, but joins or splits no words.
        low, low_bounds = text_bytes(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
        words = words._replace(hash=find_words(low, low_bounds, _byte_kinds(low)).hash)
    kind = np.where(kinds[words.start] == 2, _NUMBER, _WORD)
    second = words.start + 1 + (data[words.start] >= 0xC0)
    small = (second < words.end) & ~changed[second] & ~changed[second + 1]
    kind[upper[words.start] & small] = _NAME
    row = words.rows()
    after = np.append(False, (kind[:-1] == _NUMBER) & (row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
    kind[after & (kind == _WORD) & np.isin(words.hash, _unit_hashes())] = _UNIT
    # Several capitalised words in a row are one name.
    keep = np.ones(len(kind), bool)
    keep[1:] = ~((kind[1:] == _NAME) & (kind[:-1] == _NAME) & (row[1:] == row[:-1]))
    kind, value = kind[keep], words.hash[keep]
    return Template(kind, value, np.where(kind == _WORD, value, _MARKS[kind]), np.append(0, np.cumsum(keep))[words.offsets],
                    words.hash, np.append(np.flatnonzero(keep), len(keep)))


class Index(NamedTuple):
    """Windows of one size, sorted by hash, with the item and the token or word they start at."""

    size: int
    key: np.ndarray
    item: np.ndarray
    start: np.ndarray


class Benchmark(NamedTuple):
    """Items with their windows as templates and as plain words.

    ``size`` is the length in tokens of each item's windows, ``whole`` tells which tokens start one, and ``worded``
    which of these has words enough to be looked up as a template; the others are found by their own values only.
    ``common`` tells which words start a window that items with other texts have too, such as a usual instruction.
    """

    question: Template
    size: np.ndarray
    whole: np.ndarray
    worded: np.ndarray
    templates: list[Index]
    words: list[Index]
    common: np.ndarray


def _windows(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first value of each window that lies inside one row."""
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    hashes = windows(values, size)
    inside = np.flatnonzero(np.arange(size, size + len(hashes)) <= offsets[1:][row[:len(hashes)]])
    return hashes[inside], row[inside], inside


def _index(values: np.ndarray, offsets: np.ndarray, window: int, use: np.ndarray) -> list[Index]:
    """The windows whose first value is in ``use``; items of fewer values than ``window`` are one window of their own size."""
    counts = np.diff(offsets)
    out = []
    for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        key, item, start = _windows(values, offsets, size)
        used = (np.minimum(counts[item], window) == size) & use[start]
        order = np.argsort(key[used], kind="stable")
        out.append(Index(size, key[used][order], item[used][order], start[used][order]))
    return out


def build_index(t: Template, window: int, min_run: int) -> Benchmark:
    counts = np.diff(t.offsets)
    size = np.minimum(counts, window)
    start, length = np.arange(len(t.kind)), np.repeat(size, counts)
    end = start + length
    whole = end <= np.repeat(t.offsets[1:], counts)
    plain = np.append(0, np.cumsum(t.kind == _WORD))
    # A template with hardly any words of its own would match anywhere.
    worded = whole & (2 * (plain[np.minimum(end, len(start))] - plain[start]) >= length)
    words = _index(t.words, t.first[t.offsets], min(window, min_run), np.ones(len(t.words), bool))
    return Benchmark(t, size, whole, worded, _index(t.token, t.offsets, window, worded), words, _common_windows(t, words))


def _common_windows(t: Template, index: list[Index]) -> np.ndarray:
    """Which words start a window that several different items have; items with equal texts are one."""
    bounds, known = t.first[t.offsets], {}
    text = np.array([known.setdefault(t.words[a:b].tobytes(), len(known)) for a, b in zip(bounds, bounds[1:])])
    out = np.zeros(len(t.words), bool)
    for part in index:
        if len(part.key):
            first = np.flatnonzero(np.concatenate([[True], part.key[1:] != part.key[:-1]]))
            owner = text[part.item]
            several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
            out[part.start[np.repeat(several, np.diff(np.append(first, len(owner))))]] = True
    return out


def _conflicts(question: Template, doc: Template, start: int, shift: int, tokens: set[int]) -> set[int]:
    """Those of the question's aligned ``tokens`` whose placeholders don't repeat their values as the document's do.

    The question's token ``start`` alone makes no conflict: in the document, a name in front may have joined it.
    Beside other conflicts it counts if it is a single word there.
    """
    slots = [(q, int(question.kind[q]), int(question.value[q]), int(doc.value[q + shift])) for q in tokens if question.kind[q] != _WORD]

    def among(slots: list[tuple[int, int, int, int]]) -> set[int]:
        there, back = defaultdict(set), defaultdict(set)
        for _, kind, a, b in slots:
            there[kind, a].add(b)
            if kind == _NAME:
                back[b].add(a)
        return {q for q, kind, a, b in slots if len(there[kind, a]) > 1 or (kind == _NAME and len(back[b]) > 1)}

    found = among([s for s in slots if s[0] != start])
    single = start in tokens and doc.first[start + shift + 1] - doc.first[start + shift] == 1
    return among(slots) if found and single else found


def _runs(starts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Bounds of the runs that windows, given by first word and size, make up together."""
    begin = end = -1
    for start, size in sorted(starts):
        if start > end:
            if end > begin:
                yield begin, end
            begin = start
        end = start + size
    if end > begin:
        yield begin, end


def _hits(values: np.ndarray, offsets: np.ndarray, index: list[Index]) -> dict[tuple[int, int], dict[int, list[tuple[int, int]]]]:
    """For each row and item the windows they share, by how far the row's window lies from the item's."""
    found = defaultdict(lambda: defaultdict(list))
    for part in index:
        key, row, start = _windows(values, offsets, part.size)
        low = np.searchsorted(part.key, key)
        hit = np.flatnonzero(part.key[np.minimum(low, len(part.key) - 1)] == key) if len(part.key) else []
        for h in hit:
            for i in range(low[h], np.searchsorted(part.key, key[h], "right")):
                q, d = int(part.start[i]), int(start[h])
                found[int(row[h]), int(part.item[i])][d - q].append((q, part.size))
    return found


def find_items(doc: Template, held: Benchmark, min_share: float, min_run: int) -> Iterator[tuple[int, int, float]]:
    """Row, item and share of the item's windows that the row holds, word by word or with consistent placeholders.

    A pair needs ``min_share`` of the windows or ``min_run`` words of the item in a row, without windows that other items have too.
    """
    question = held.question
    alike, same = _hits(doc.token, doc.offsets, held.templates), _hits(doc.words, doc.first[doc.offsets], held.words)
    for row, item in alike.keys() | same.keys():
        seen, longest = set(), 0
        for shift, starts in alike.get((row, item), {}).items():
            wrong = _conflicts(question, doc, int(question.offsets[item]), shift, {q for s, size in starts for q in range(s, s + size)})
            seen.update(s for s, size in starts if wrong.isdisjoint(range(s, s + size)))
        for starts in same.get((row, item), {}).values():
            longest = max([longest, *(end - begin for begin, end in _runs([s for s in starts if not held.common[s[0]]]))])
            for begin, end in _runs(starts):
                a, b = np.searchsorted(question.first, begin), np.searchsorted(question.first, end, "right")
                seen.update(range(a, b - int(held.size[item])))
        tokens = slice(question.offsets[item], question.offsets[item + 1])
        # Windows of mostly placeholders can't come back with other values, so a copy may also do without them.
        share = max(len(seen) / np.count_nonzero(held.whole[tokens]),
                    np.count_nonzero(held.worded[list(seen)]) / max(1, np.count_nonzero(held.worded[tokens])))
        if seen and share >= min_share or longest >= min_run:
            yield row, item, share


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text", window: int = 8,
                         min_share: float = 0.5, min_run: int = 13) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, verbatim or with other numbers, names or units.

    Returns ``id_column``, ``item_column`` (longs) and ``share``: how many of the
    item's windows of ``window`` template tokens the document holds. This is
    ``min_share`` or more, or the document quotes ``min_run`` or more words of the
    item in a row, capitals and punctuation aside, however long the item is. Words that
    several items share, such as an instruction, don't count as such a quote. Documents
    without an item are not returned. Null and empty texts match nothing. Windows with more placeholders than words are found with their
    own values only, and the share without them counts if it is larger. Equal rows
    give equal pairs. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    def search(block: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast(table.to_batches() if table.num_rows else [])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for held in sent.value:
                index = build_index(templates(held.column("text")), window, min_run)
                for batch in batches:
                    for part in row_slices(batch):
                        pairs = list(find_items(templates(part.column("text")), index, min_share, min_run))
                        if pairs:
                            row, item, share = zip(*pairs)
                            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), held.column("item").take(pa.array(item)),
                                                              pa.array(share, pa.float64())], ["id", "item", "share"])

        return rows.mapInArrow(run, "id long, item long, share double")

    found = reduce(DataFrame.unionAll, map(search, range(blocks)))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share")
