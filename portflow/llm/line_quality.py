"""Document quality from labelled lines.

A linear-chain conditional random field marks every line of a document good or
bad. It sees shapes, not words: how long a line is, how much of it are letters,
capitals, digits or symbols, how often words repeat, and the same of the lines
before and after. Forward-backward gives each line's probability of being good,
and a document's score is their mean, weighted by length.

The field is fitted on a bounded number of labelled documents, whose label holds
for each of their lines; a clean line in a bad document is outweighed by all the
clean lines elsewhere.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import find_words, row_slices, text_bytes

FIT_DOCUMENTS = 1_000
_LETTER, _CAPITAL, _DIGIT, _SYMBOL = range(4)
_SHAPES = np.zeros((4, 256), bool)
_SHAPES[_LETTER, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SHAPES[_CAPITAL, 0x41:0x5B] = True
_SHAPES[_DIGIT, 0x30:0x3A] = True
_SHAPES[_SYMBOL, 0x21:0x7F] = True
_SHAPES[_SYMBOL] &= ~(_SHAPES[_LETTER] | _SHAPES[_DIGIT])


class Lines(NamedTuple):
    """Features and length of all lines of a batch, and each document's first line (plus the total at the end)."""

    features: np.ndarray
    length: np.ndarray
    offsets: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Lines end at line feeds; a text without one is one line, an empty or null text too."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    start = np.concatenate([bounds[:-1], breaks + 1])
    # A document's first line goes before any line that starts at the same byte but belongs to it or to a later one.
    doc = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    offsets = np.searchsorted(doc, np.arange(len(bounds)))
    end = np.append(start[1:], len(data))
    end[offsets[1:] - 1] = bounds[1:]
    length = end - start
    size = np.maximum(length, 1)
    columns = [np.log1p(length)]
    for shape in _SHAPES:
        total = np.append(0, np.cumsum(shape[data]))
        columns.append((total[end] - total[start]) / size)
    words = find_words(data, bounds)
    line = np.searchsorted(start, words.start, "right") - 1
    count = np.bincount(line, minlength=len(start))
    known = np.sort((line.astype(np.uint64) << np.uint64(36)) | (words.hash >> np.uint64(28)))
    fresh = known[np.append(True, known[1:] != known[:-1])] if len(known) else known
    distinct = np.bincount((fresh >> np.uint64(36)).astype(np.int64), minlength=len(start))
    columns += [distinct / np.maximum(count, 1), np.log1p(length / np.maximum(count, 1))]
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = np.ones(len(own) + 1, bool)
    inner[offsets] = False
    before[1:][inner[1:-1]] = own[:-1][inner[1:-1]]
    after[:-1][inner[1:-1]] = own[1:][inner[1:-1]]
    return Lines(np.hstack([own, before, after, ~inner[:-1, None], ~inner[1:, None]]), length + 1, offsets)


def _marginals(good: np.ndarray, moves: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    ``good`` is each line's log-odds of being good on its own, ``moves`` the log
    weight of each pair of neighbouring labels. Returns each line's probability of
    being good and the expected number of each pair.
    """
    own = 1 / (1 + np.exp(np.clip(np.stack([good, -good], axis=1), -30, 30)))
    weight = np.exp(moves)
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    first, counts = offsets[:-1][order], counts[order]
    ahead, back = own.copy(), np.ones_like(own)
    ahead[first] /= ahead[first].sum(1, keepdims=True)
    longest = int(counts[0]) if len(counts) else 0
    running = np.searchsorted(-counts, -np.arange(longest + 1), "left")  # documents with more lines than that
    for t in range(1, longest):
        at = first[:running[t]] + t
        step = own[at] * (ahead[at - 1] @ weight)
        ahead[at] = step / step.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = first[:running[t]] + t
        step = (own[at] * back[at]) @ weight.T
        back[at - 1] = step / step.sum(1, keepdims=True)
    both = ahead * back
    later = np.ones(len(own), bool)
    later[first] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * weight * (own[at] * back[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


class LineModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's length-weighted mean probability of good lines."""
        lines = line_features(texts)
        if not len(texts):
            return np.zeros(0)
        good, _ = _marginals((lines.features - self.mean) / self.scale @ self.weights[1:] + self.weights[0], self.moves, lines.offsets)
        return np.add.reduceat(good * lines.length, lines.offsets[:-1]) / np.add.reduceat(lines.length, lines.offsets[:-1])


def fit_lines(texts: pa.Array, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps of adaptive size (Adam), with a small penalty on large weights."""
    lines = line_features(texts)
    mean, scale = lines.features.mean(0), lines.features.std(0) + 1e-6
    x = np.hstack([np.ones((len(lines.features), 1)), (lines.features - mean) / scale])
    y = np.repeat(labels, np.diff(lines.offsets)).astype(int)
    inner = np.ones(len(y), bool)
    inner[lines.offsets[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * y[at - 1] + y[at], minlength=4)
    value = np.zeros(x.shape[1] + 4)
    pace, spread = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, rounds + 1):
        good, pairs = _marginals(x @ value[:-4], value[-4:].reshape(2, 2), lines.offsets)
        slope = np.concatenate([x.T @ (y - good), seen - pairs.ravel()]) / len(y) - penalty * value
        pace, spread = 0.9 * pace + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        value += 0.1 * (pace / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return LineModel(mean, scale, value[:-4], value[-4:].reshape(2, 2))


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", limit: int = FIT_DOCUMENTS) -> LineModel | None:
    """Fit the field on up to ``limit`` documents of each label (0 and 1), chosen by a hash of their id.

    Only those documents reach the driver. Returns None if either label has no document.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    chosen = [marked.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(limit) for label in (0, 1)]
    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(F.broadcast(chosen[0].unionAll(chosen[1])), "id").select("id", "text", "label").toArrow().combine_chunks())
    sample = sample.sort_by("id")
    found = sample.column("label").to_numpy()
    if not 0 < found.sum() < len(found):
        return None
    return fit_lines(sample.column("text").combine_chunks(), found)


def quality_score(model: LineModel | None, text: Column | str) -> Column:
    """The score (0 to 1, higher is better) of each text in a column.

    A null or empty text is scored as one empty line. Without a model every score
    is 1, so nothing is rejected.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.ones(len(texts)))
        parts = row_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(model.score(p.column("text")) for p in parts)]))

    return score(text)
