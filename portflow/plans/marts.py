"""The three reporting tables behind the traffic and tonnage dashboards.

* ``port_tonnage``: per port report, four tonnage shares, their bands and a
  flag telling whether the port code also appears in the crossings feed.
* ``port_monthly_traffic``: crossings summed per name, code, month and measure.
* ``port_description``: the long tonnage name next to every crossing row with
  the same code (a bag: repeats in either input multiply).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions import parse_month, presence_label, share_band, share_of
from portflow.sources.catalog import REPORTING_DATABASE, replace_table
from portflow.session import read_table

SHARE_COLUMNS = [
    ("foreign", "foreign_pct", "binned_foreign_pct"),
    ("domestic", "domestic_pct", "binned_domestic_pct"),
    ("imports", "import_pct", "binned_import_pct"),
    ("exports", "export_pct", "binned_export_pct"),
]


def crossing_codes(crossings: DataFrame) -> DataFrame:
    """Distinct non-NULL crossing port codes, as column ``_code``.

    Reducing the fact table to its keys before joining means the join cannot
    fan out, and the partial aggregation collapses a hot code inside each task.
    """
    return (crossings.select(F.col("port_code").alias("_code"))
            .where(F.col("_code").isNotNull())
            .distinct())


def with_port_type(ports: DataFrame, crossings: DataFrame, key: str = "port") -> DataFrame:
    """Add ``port_type``: 'Border' when ``key`` occurs as a crossing port code."""
    codes = crossing_codes(crossings)
    return (ports.join(codes, ports[key] == codes["_code"], "left")
            .withColumn("port_type", presence_label("_code"))
            .drop("_code"))


def port_tonnage(ports: DataFrame, crossings: DataFrame, strict: bool = False) -> DataFrame:
    """Trade profile per port report: shares, bands and border flag, repeats removed."""
    flagged = with_port_type(ports, crossings)
    shares = [share_of(F.col(part), F.col("total"), strict).alias(name)
              for part, name, _ in SHARE_COLUMNS]
    projected = flagged.select(
        "port", "port_name",
        F.col("total").alias("total_tonnage"),
        F.col("latitude1").cast("double").alias("latitude"),
        F.col("longitude1").cast("double").alias("longitude"),
        *shares,
        "port_type",
    )
    banded = projected.select(
        "port", "port_name", "total_tonnage", "latitude", "longitude",
        *[name for _, name, _ in SHARE_COLUMNS],
        *[share_band(name).alias(band) for _, name, band in SHARE_COLUMNS],
        "port_type",
    )
    return banded.distinct()


def port_monthly_traffic(crossings: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per exact port name, code, parsed month and measure.

    NULL keys form groups of their own and an all-NULL group sums to NULL;
    every delivered row counts, repeats and revisions included. ``dealt_by`` names
    further columns that are equal within each group; rows already dealt out by them,
    or by them and the port, are summed without another shuffle.
    """
    return (crossings
            .groupBy(*dealt_by, F.col("port_name"), F.col("port_code"),
                     parse_month("date").alias("month_year"),
                     F.col("measure").alias("cargo_type"))
            .agg(F.sum("value").cast("bigint").alias("monthly_count")).drop(*dealt_by))


def port_description(crossings: DataFrame, ports: DataFrame, dedupe: bool = False) -> DataFrame:
    """Each crossing row paired with every port report of the same code.

    The result keeps one row per matching pair. Catalyst broadcasts the port
    side only when its measured size is under the broadcast threshold; larger
    inputs use a sort-merge join whose hot code adaptive execution splits.
    """
    c = crossings.select("port_name", "state", "port_code").alias("c")
    p = ports.select("port", "port_name").alias("p")
    out = (c.join(p, F.col("c.port_code") == F.col("p.port"), "inner")
           .select(F.col("p.port_name").alias("long_name"),
                   F.col("c.port_name").alias("short_name"),
                   F.col("c.state").alias("state"),
                   F.col("c.port_code").alias("port_code")))
    return out.distinct() if dedupe else out


def build_port_tonnage(spark: SparkSession, root: str) -> DataFrame:
    """Replace reporting table ``port_tonnage`` from the tables under ``root``."""
    df = port_tonnage(read_table(spark, root, "port_trade"), read_table(spark, root, "crossing_counts"))
    return replace_table(df, "port_tonnage", REPORTING_DATABASE)


def build_port_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Replace reporting table ``port_monthly_traffic`` from the crossings under ``root``."""
    df = port_monthly_traffic(read_table(spark, root, "crossing_counts"))
    return replace_table(df, "port_monthly_traffic", REPORTING_DATABASE)


def build_port_description(spark: SparkSession, root: str) -> DataFrame:
    """Replace reporting table ``port_description`` from the tables under ``root``."""
    df = port_description(read_table(spark, root, "crossing_counts"), read_table(spark, root, "port_trade"))
    return replace_table(df, "port_description", REPORTING_DATABASE)


def port_description_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (long name, short name, state, code) pairing once."""
    return port_description(read_table(spark, root, "crossing_counts"),
                            read_table(spark, root, "port_trade"), dedupe=True)
