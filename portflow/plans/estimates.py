"""Approximate and sampled answers with stated error bounds.

* distinct ports per month: HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation, far inside a 5% bound; its sketch is a fixed
  few kilobytes per group whatever the data size.
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  10,000, i.e. rank error at most n / 10,000, and every answer is a value of
  the input.
* heavy hitters: the per-code sums are exact. A partial aggregation already
  reduces the raw rows to one row per code and task before any shuffle, so a
  counter sketch would save nothing; the total comes from a scalar subquery
  rather than a join or a global window.
* sampled totals: a Bernoulli 10% row sample, Horvitz-Thompson scaled, in the
  same single pass that counts rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.operators.series import with_month
from portflow.session import read_table

QUANTILE_ACCURACY = 10_000


def _crossings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crossing_counts")


def approx_distinct_ports_per_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting port codes per month."""
    c = with_month(_crossings(spark, root)).where(
        F.col("port_code").isNotNull() & F.col("month_year").isNotNull())
    return c.groupBy("month_year").agg(
        F.approx_count_distinct("port_code", rsd).cast("double").alias("approx_ports"))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of counts per measure."""
    c = _crossings(spark, root).where(F.col("measure").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = c.groupBy("measure").agg(F.count("value").alias("n"), q.alias("_q"))
    return out.select("measure", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_hitter_ports(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Port codes carrying at least ``min_share`` of all counted traffic."""
    c = _crossings(spark, root).where(F.col("port_code").isNotNull() & F.col("value").isNotNull())
    per_code = c.groupBy("port_code").agg(F.sum("value").alias("_s"))
    total = per_code.agg(F.sum("_s")).scalar()
    shares = per_code.select("port_code", (F.col("_s").cast("double") / total.cast("double")).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def sampled_traffic_estimate(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Total traffic per measure estimated from a ``fraction`` Bernoulli row sample."""
    c = (_crossings(spark, root).where(F.col("measure").isNotNull())
         .withColumn("_kept", F.rand(seed) < F.lit(fraction)))
    kept = F.col("_kept")
    out = c.groupBy("measure").agg(
        F.count("value").alias("n_rows"),
        (F.coalesce(F.sum(F.when(kept, F.col("value"))), F.lit(0)).cast("double") / F.lit(fraction))
        .alias("estimated_total"))
    return out.where(F.col("n_rows") > 0)
