"""Language recognition with high-dimensional n-gram profiles.

Every letter of Unicode has a random vector of -1 and 1, drawn from a hash of its
code point. An n-gram binds its letters' vectors, each shifted by its place in the
n-gram, by multiplication; a text is the sum of its n-grams' vectors. Texts of one
language point the same way, so a language's prototype is the sum of its texts,
and a document has the language whose prototype has the largest cosine with it.

Vectors are kept as bits, of which a set one stands for -1. To multiply is then to
combine bits by exclusive or, and whole 64-bit words are shifted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import mix, row_slices

UNKNOWN = "und"
DIMENSIONS = 512
_BITS = 18  # all letters lie below this power of two
_GRAMS = 1 << 14  # vectors unpacked at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the letter it stands for, in lower case, or 0 for what isn't a letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(1 << _BITS))], np.int64)


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    words = DIMENSIONS // 64
    return mix(np.arange(1, (words << _BITS) + 1, dtype=np.uint64)).reshape(-1, words)


def _profile(text: str | None) -> np.ndarray | None:
    """The sum of the vectors of each three symbols in a row, as a unit vector; None if no letter is among them."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    found = np.zeros(len(points) + 2, np.int64)
    found[1:-1] = _letters().take(points, mode="clip")
    if not found.any():
        return None
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] | found[:-1]) > 0  # one blank between words, and one at either end
    found = found[keep]
    grams, counts = np.unique((found[:-2] << _BITS | found[1:-1]) << _BITS | found[2:], return_counts=True)
    letters, last, total = _letter_vectors(), (1 << _BITS) - 1, np.zeros(DIMENSIONS, np.float32)
    for a in range(0, len(grams), _GRAMS):
        part, weights = grams[a:a + _GRAMS], counts[a:a + _GRAMS].astype(np.float32)
        bound = np.roll(letters[part >> 2 * _BITS], 2, axis=1) ^ np.roll(letters[part >> _BITS & last], 1, axis=1) ^ letters[part & last]
        total += weights.sum() - 2 * (weights @ np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32))
    return _unit(total)


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One profile per language and task, in which each text weighs the same."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in row_slices(batch):
            for lang, profile in zip(part.column("lang").to_pylist(), map(_profile, part.column("text").to_pylist())):
                if profile is not None:
                    sums[lang] = sums.get(lang, 0.0) + profile.astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": list(sums.values())})


def learn_prototypes(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector for each language of ``docs``, from all rows that have a text with letters and a language.

    Each task adds up its own rows, so only one vector per task and language is
    shuffled, and one per language reaches the driver: 4 kB for each language code.
    """
    labelled = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where("lang is not null")
    sums = labelled.mapInArrow(_sum_batches, "lang string, profile array<double>")
    total = (sums.select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts")))
    return {r.lang: _unit(np.array([p.value for p in r.parts])).astype(np.float32) for r in total.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (the cosine, at least 0) of every row.

    ``lang_pred`` is ``und``, with score 0, if the text is null or has no letter, or
    if there are no prototypes. Ties go to the first code in alphabetical order.
    Ids may be null or repeat; other columns are not read.
    """
    langs = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in langs], np.float32).reshape(len(langs), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                names, scores = [], []
                for profile in map(_profile, part.column("text").to_pylist()):
                    cosines = matrix @ profile if profile is not None else np.zeros(0)
                    best = int(np.argmax(cosines)) if len(cosines) else -1
                    names.append(langs[best] if best >= 0 else UNKNOWN)
                    scores.append(min(max(float(cosines[best]), 0.0), 1.0) if best >= 0 else 0.0)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 ["id", "lang_pred", "score"])

    kind = docs.select(id_column).dtypes[0][1]
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def is_held_out(id_column: str = "doc_id") -> Column:
    """The quarter of documents that no model learns from: those whose id's CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
