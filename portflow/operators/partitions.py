"""Partition-level helpers for tables that are rewritten one partition at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def values_filter(df: DataFrame, column: str) -> Column:
    """A filter matching exactly the values of ``column`` present in ``df`` (NULL included).

    Used on a partition column it is a static partition filter, so a reader
    of the table opens only those partitions. Only the distinct values reach
    the driver (for month partitions: at most one per month).
    """
    values = [r[0] for r in df.select(column).distinct().collect()]
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return cond
