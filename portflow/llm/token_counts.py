"""Token counts of whole texts, without keeping the tokens.

Arrow functions return only lengths. Batches are cut by bytes instead of rows,
and long texts are split at safe boundaries (see ``token_parts``), so neither a
batch of long documents nor a single huge one needs more memory than its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.arrow_text import row_slices
from portflow.llm.token_parts import PartEncoder, default_model


@lru_cache(maxsize=1)
def _encoder(path: str) -> PartEncoder:
    return PartEncoder(path, len)


def _count_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    for batch in batches:
        for part in row_slices(batch):
            texts = part.column("text")
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array(map(sum, encoder(texts.to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), size, counts], ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str | None = None) -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``model`` is the path of a SentencePiece model that every executor can read.
    Counts are those of the library's encoder without begin or end tokens; the
    names of special tokens inside a text are ordinary text. A null or empty
    text has 0 of both. Ids may be null or repeat; other columns are not read.
    """
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_count_batches, path=model or default_model()),
        f"id {docs.select(id_column).dtypes[0][1]}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
