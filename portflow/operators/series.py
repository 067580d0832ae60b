"""Monthly series per (port code, measure) and calendar-month window arithmetic.

A series holds at most one total per calendar month, so every per-series
window below sorts a bounded number of rows (one per reported month) no
matter how many raw rows a hot port delivers: the raw rows are collapsed by
the partial aggregation before any shuffle. Windows order by the month index
(``year * 12 + month - 1``) and use RANGE frames, so "12 months earlier" means
the calendar month, not the row 12 positions back, and gaps stay gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import month_from_index, month_index, parse_month

SERIES_KEYS = ("port_code", "measure")


def with_month(crossings: DataFrame) -> DataFrame:
    """Add ``month_year`` parsed from the delivered month text."""
    return crossings.withColumn("month_year", parse_month("date"))


def monthly_totals(crossings: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   require: Sequence[str] = ("port_code", "value")) -> DataFrame:
    """Sum of ``value`` per ``keys`` and parsed month, as ``total_count``.

    Rows with NULL ``month_year`` or NULL in any ``require`` column are left out;
    every remaining row counts, repeats and revisions included.
    """
    df = with_month(crossings)
    cond = F.col("month_year").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return (df.where(cond)
            .groupBy(*keys, "month_year")
            .agg(F.sum("value").cast("bigint").alias("total_count")))


def series_window(keys: Sequence[str] = SERIES_KEYS, by: str = "month_year") -> Window:
    return Window.partitionBy(*keys).orderBy(month_index(by))


def value_months_back(value: str, months: int, keys: Sequence[str] = SERIES_KEYS,
                      by: str = "month_year") -> Column:
    """``value`` of the same series exactly ``months`` calendar months earlier, or NULL.

    Like an equi-join on the keys, a NULL key or month never finds an earlier row.
    """
    w = series_window(keys, by).rangeBetween(-months, -months)
    known = F.col(by).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    return F.when(known, F.sum(value).over(w))


def trailing(value: str, months: int, keys: Sequence[str] = SERIES_KEYS,
             by: str = "month_year") -> tuple[Column, Column]:
    """Sum and count of ``value`` over the ``months`` calendar months ending at this row."""
    w = series_window(keys, by).rangeBetween(-(months - 1), 0)
    return F.sum(value).over(w), F.count(value).over(w)


def gaps(months: DataFrame, keys: Sequence[str] = SERIES_KEYS, by: str = "month_year",
         carry: Sequence[str] = ()) -> DataFrame:
    """Months missing strictly inside each series, one row per missing month.

    ``months`` holds one row per reported month of a series. Each row is paired
    with the next reported month of its series (``lead``); when they are more
    than one month apart the months between are generated with ``sequence``.
    Columns in ``carry`` come along as ``<name>`` (this month) and
    ``next_<name>`` (the next reported month). Output: ``keys``, ``missing_idx``,
    ``missing_month``, ``gap_start_idx``, ``gap_end_idx`` and the carried columns.
    """
    w = Window.partitionBy(*keys).orderBy("_idx")
    df = (months.withColumn("_idx", month_index(by))
          .withColumn("_next_idx", F.lead("_idx").over(w)))
    for c in carry:
        df = df.withColumn(f"next_{c}", F.lead(c).over(w))
    df = df.where(F.col("_next_idx") - F.col("_idx") > 1)
    out = df.select(*keys, *carry, *[f"next_{c}" for c in carry],
                    F.col("_idx").alias("gap_start_idx"), F.col("_next_idx").alias("gap_end_idx"),
                    F.explode(F.sequence(F.col("_idx") + 1, F.col("_next_idx") - 1)).alias("missing_idx"))
    return out.withColumn("missing_month", month_from_index("missing_idx"))
