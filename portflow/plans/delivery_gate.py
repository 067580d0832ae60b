"""A gate in front of the crossings table that holds back deliveries which look faulty as a whole.

A delivery is all rows received in one calendar month (UTC). It is compared with
the earlier deliveries that passed: with the usual size of their values, and with
the port codes they held. Each delivery is summed up in one row and one count per
port code, so judging reads the crossings once and orders only these summaries.
"""

from __future__ import annotations

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import utc_date
from portflow.session import read_if_present, read_table, store_dir

MIN_HISTORY = 12  # deliveries that must have passed before one can be held
MIN_ROWS = 50  # smaller deliveries say too little about themselves
RECENT = 24  # passed deliveries that tell what is usual
VERDICT = "delivery_month date, n_rows long, is_held boolean, reason string"


def fault(delivery: Row, new_share: float, passed: list[Row]) -> str | None:
    """Why a delivery looks faulty, or None. ``passed`` are the earlier ones that weren't held."""
    if len(passed) < MIN_HISTORY or delivery.n_rows < MIN_ROWS:
        return None
    recent = passed[-RECENT:]
    if delivery.null_share > 0.5 and delivery.null_share > 2 * median(p.null_share for p in recent):
        return f"{delivery.null_share:.0%} of the values are missing"
    if new_share > 0.5:
        return f"{new_share:.0%} of the rows have port codes that were never delivered before"
    levels = [p.level for p in recent if p.level is not None]
    if levels and delivery.level is not None and abs(delivery.level - median(levels)) > 1.5:
        return f"values are about {10 ** (delivery.level - median(levels)):.3g} times as high as usual"
    return None


def judge_deliveries(crossings: DataFrame, released: frozenset[date] = frozenset()) -> DataFrame:
    """A verdict for each delivery month, from that delivery and earlier ones only. ``released`` months pass.

    Whether port codes are new depends on which earlier deliveries passed, so verdicts
    are worked out again until they agree with that; each round settles one more held
    delivery at least. One row per month reaches the driver.
    """
    c = crossings.select(F.trunc(utc_date("received_at"), "month").alias("delivery_month"), "port_code", "value")
    level = F.percentile_approx(F.when(F.col("value") > 0, F.log10("value")), 0.5).alias("level")
    deliveries = c.groupBy("delivery_month").agg(F.count("*").alias("n_rows"), F.avg(F.col("value").isNull().cast("int")).alias("null_share"), level)
    deliveries = deliveries.orderBy("delivery_month").collect()
    codes = c.groupBy("delivery_month", "port_code").agg(F.count("*").alias("n")).where("port_code is not null").checkpoint()
    held: dict[date, str] = {}
    while True:
        since = codes.where(~F.col("delivery_month").isin(list(held))) if held else codes
        since = since.groupBy("port_code").agg(F.min("delivery_month").alias("since"))
        new = F.when(F.coalesce(F.col("since") >= F.col("delivery_month"), F.lit(True)), F.col("n"))
        shares = {r[0]: (r[1] or 0) / r[2] for r in codes.join(since, "port_code", "left").groupBy("delivery_month").agg(F.sum(new), F.sum("n")).collect()}
        verdicts, passed = {}, []
        for d in deliveries:
            reason = None if d.delivery_month in released else fault(d, shares.get(d.delivery_month, 0), passed)
            if reason:
                verdicts[d.delivery_month] = reason
            else:
                passed.append(d)
        if verdicts.keys() == held.keys():
            rows = [(d.delivery_month, d.n_rows, d.delivery_month in verdicts, verdicts.get(d.delivery_month)) for d in deliveries]
            return crossings.sparkSession.createDataFrame(rows, VERDICT)
        held = verdicts


class DeliveryGate:
    """Accepted and held deliveries below ``store``, each delivery a partition of its own."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.rows, self.requests = spark, f"{store}/rows", f"{store}/released"

    def released(self) -> frozenset[date]:
        """Held deliveries that someone let pass."""
        asked = read_if_present(self.spark, self.requests, "delivery_month date", "json")
        return frozenset() if asked is None else frozenset(r[0] for r in asked.collect())

    def release(self, delivery_month: date) -> None:
        """Let a held delivery pass from the next ``load`` on."""
        self.spark.createDataFrame([(delivery_month,)], "delivery_month date").coalesce(1).write.mode("append").json(self.requests)

    def load(self, crossings: DataFrame) -> DataFrame:
        """Judge all deliveries and store their rows as accepted or held; return the verdicts."""
        verdicts = judge_deliveries(crossings, self.released())
        rows = crossings.withColumn("delivery_month", F.trunc(utc_date("received_at"), "month"))
        rows = rows.join(F.broadcast(verdicts.drop("n_rows")), "delivery_month").hint("rebalance", "delivery_month")
        rows.write.mode("overwrite").partitionBy("is_held", "delivery_month").parquet(self.rows)
        return verdicts

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.rows).withColumn("is_held", F.col("is_held").cast("boolean"))

    def accepted(self) -> DataFrame:
        """The rows of all deliveries that passed."""
        return self._stored().where("not is_held").drop("is_held", "reason", "delivery_month")

    def held(self) -> DataFrame:
        """The rows of held deliveries with the reason."""
        return self._stored().where("is_held").drop("is_held")


def hold_faulty_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load the deliveries that look sound, hold the others, and say which and why."""
    return DeliveryGate(spark, store_dir(spark, "hold_faulty_deliveries", root)).load(read_table(spark, root, "crossing_counts"))
