"""Port descriptions and border flags that follow added and withdrawn deliveries.

The description pairs each crossing row with each report of its port, so it only
depends on how many crossing rows there are of each port code, name and state.
These counts are stored. A change adds the counts of its own rows or takes them
away, and both reporting tables follow from the new counts: the crossings
themselves are never read or joined again. As counts add up in any order, so do
changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import utc_micros
from portflow.plans.marts import port_tonnage
from portflow.session import read_table, store_dir
from portflow.sources.releases import Releases

CROSSING_KEY = ["port_code", "port_name", "state"]
DESCRIPTION_KEY = ["long_name", "short_name", "state", "port_code"]


class PortDescriptions:
    """Tables ``port_description``, with a row's repeats in ``copies``, and ``port_tonnage``.

    Every change makes a release that holds both tables and the counts behind them.
    It is named for the change, so a change that is repeated after a stop counts once.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.releases = Releases(spark, store)

    def apply(self, change: str, ports: DataFrame, added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> int:
        """Add or withdraw crossing rows; return the release that includes them.

        ``ports`` are the tonnage reports to describe. Rows may be withdrawn before they are added.
        """
        done = self.releases.made_from(change)
        if done is not None:
            return done
        parts = [rows.groupBy(*CROSSING_KEY).agg((sign * F.count("*")).alias("n_rows"))
                 for rows, sign in ((added, 1), (withdrawn, -1)) if rows is not None]
        if self.releases.current() is not None:
            parts.append(self.releases.read("crossing_rows"))
        release = self.releases.next()
        counts = reduce(DataFrame.unionByName, parts).groupBy(*CROSSING_KEY).agg(F.sum("n_rows").alias("n_rows")).where("n_rows <> 0")
        counts = self.releases.write(counts, "crossing_rows", release).where("n_rows > 0")
        reports = ports.groupBy("port", F.col("port_name").alias("long_name")).agg(F.count("*").alias("n_reports"))
        described = (counts.withColumnRenamed("port_name", "short_name").join(reports, F.col("port_code") == F.col("port"))
                     .select(*DESCRIPTION_KEY, (F.col("n_rows") * F.col("n_reports")).alias("copies")))
        self.releases.write(described, "port_description", release)
        self.releases.write(port_tonnage(ports, counts), "port_tonnage", release)
        self.releases.make_current(release, change)
        return release

    def changes(self, before: int, after: int) -> DataFrame:
        """Description rows whose number of copies differs between two releases; 0 where a row is absent."""
        old, new = (self.releases.read("port_description", r).withColumnRenamed("copies", name)
                    for r, name in ((before, "old_copies"), (after, "new_copies")))
        both = old.unionByName(new, allowMissingColumns=True).groupBy(*DESCRIPTION_KEY).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old_copies", "new_copies")])
        return both.where("old_copies <> new_copies")


def incremental_port_description(spark: SparkSession, root: str, cutoff: str = "2026-01-01T00:00:00",
                                 withdrawn_from: str = "2025-12-01T00:00:00") -> DataFrame:
    """What later deliveries and the withdrawal of the last ones before ``cutoff`` (UTC) change in the port description."""
    crossings, ports = read_table(spark, root, "crossing_counts"), read_table(spark, root, "port_trade")
    end, start = (F.timestamp_micros(F.lit(utc_micros(t))) for t in (cutoff, withdrawn_from))
    received, job = F.col("received_at"), PortDescriptions(spark, store_dir(spark, "incremental_port_description", root))
    before = job.apply(f"received before {cutoff}", ports, added=crossings.where(received < end))
    job.apply(f"received from {cutoff}", ports, added=crossings.where(received >= end))
    after = job.apply(f"withdrawn from {withdrawn_from} to {cutoff}", ports, withdrawn=crossings.where((received >= start) & (received < end)))
    return job.changes(before, after)
