"""How far recent traffic departs from what earlier years led to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import parse_month
from portflow.plans.history import merge_latest
from portflow.session import read_table

SERIES = ["border", "cargo_type"]
YEARS_BACK = 4


def expected_months(totals: DataFrame, before: str) -> DataFrame:
    """For each series and month, the average of that calendar month in up to four years before it.

    ``totals`` has the series, ``month_year`` and ``total``. Only months before ``before`` are learned from.
    """
    shifted = F.explode(F.transform(F.sequence(F.lit(1), F.lit(YEARS_BACK)), lambda k: F.add_months("month_year", 12 * k))).alias("month_year")
    return (totals.where(F.col("month_year") < F.lit(before).cast("date")).select(*SERIES, "total", shifted)
            .groupBy(*SERIES, "month_year").agg(F.avg("total").alias("expected")))


def impact(totals: DataFrame, since: str = "2025-01-01", min_months: int = 24) -> DataFrame:
    """Each month from ``since`` on against its expectation, for series with ``min_months`` months before.

    The same estimate is made for earlier months too. How far these missed it, from
    the 2.5th to the 97.5th percentile of their ratios, gives the range. A series
    without such months has a range from 0 to twice the expectation, and a calendar
    month without earlier counts takes the series' average.
    """
    start = F.lit(since).cast("date")
    expected = expected_months(totals, since)
    past = totals.where(F.col("month_year") < start).join(expected, [*SERIES, "month_year"], "left")
    ratio = F.when(F.col("expected") > 0, F.col("total") / F.col("expected"))
    learned = past.groupBy(*SERIES).agg(F.count("*").alias("n"), F.avg("total").alias("average"),
                                        *[F.percentile(ratio, F.lit(p)).alias(name) for name, p in (("low", 0.025), ("high", 0.975))])
    rows = totals.where(F.col("month_year") >= start).join(learned.where(F.col("n") >= min_months), SERIES).join(expected, [*SERIES, "month_year"], "left")
    rows = rows.withColumn("e", F.coalesce("expected", "average"))
    ends = [F.col("e") * F.coalesce(c, F.lit(default)) for c, default in (("low", 0.0), ("high", 2.0))]
    rows = rows.withColumn("lower_count", F.least("e", *ends)).withColumn("upper_count", F.greatest("e", *ends))
    return rows.select(*SERIES, "month_year", F.col("total").alias("actual_count"), F.col("e").alias("expected_count"), "lower_count", "upper_count",
                       (~F.col("total").between(F.col("lower_count"), F.col("upper_count"))).alias("is_affected"),
                       F.when(F.col("e") != 0, (F.col("total") - F.col("e")) / F.col("e")).alias("effect_share"))


def policy_impact_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per border and cargo type since January 2025 against what earlier years led to expect."""
    state = merge_latest(None, read_table(spark, root, "crossing_counts"))
    rows = state.select("border", F.lower(F.trim("measure")).alias("cargo_type"), parse_month("date").alias("month_year"), "value")
    known = " and ".join(f"{c} is not null" for c in rows.columns)
    return impact(rows.where(known).groupBy(*SERIES, "month_year").agg(F.sum("value").alias("total")))
