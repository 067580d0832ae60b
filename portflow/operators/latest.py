"""Latest-row-per-key selection as an aggregate instead of a window.

``max(struct(order..., payload...))`` picks, per key, the row that is greatest
in the ordering columns. In Spark's struct ordering a NULL field sorts lowest,
which is the tie rule the jobs need ("NULL counting lowest").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    """The greatest ``struct(order..., payload...)`` of a group."""
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    return F.max(F.struct(*fields, *[F.col(c) for c in payload]))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None, together: bool = False) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``; columns as in ``columns``.

    Rows are dealt out by key before they are grouped. Grouping by a struct sorts its
    input, and a task that reads a large block of mostly different keys would sort,
    and spill, all of it only to shuffle nearly as many rows. With ``together`` the
    caller has already dealt them out, by some of the ``keys``.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    picked = (df if together else df.repartition(*keys)).groupBy(*keys).agg(latest_struct(order, payload).alias("_r"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in columns])
