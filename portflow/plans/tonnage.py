"""Tonnage questions over the principal-ports reports, alone or joined with crossings.

The ports table is a dimension (one row per port and report year). Crossings
enter these jobs only after being reduced per port code (distinct codes,
code-state pairs or per-code sums), so every join here is between two
aggregated, port-sized inputs and Catalyst may broadcast a side only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.shares import share_of
from portflow.functions.text import fold_measure
from portflow.operators.latest import latest_per_key
from portflow.operators.ranking import dense_rank_desc
from portflow.operators.series import with_month
from portflow.plans.marts import crossing_codes, port_tonnage, with_port_type
from portflow.session import read_table

PORT_COLUMNS = ["port", "port_name", "year", "total", "foreign", "domestic",
                "imports", "exports", "latitude1", "longitude1"]


def _ports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "port_trade")


def _crossings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crossing_counts")


def latest_reports(ports: DataFrame) -> DataFrame:
    """Each port's report with the greatest year, one row per port."""
    return latest_per_key(ports, ["port"], ["year"], PORT_COLUMNS)


def latest_port_trade(spark: SparkSession, root: str) -> DataFrame:
    """Keep each port's most recent tonnage report."""
    return latest_reports(_ports(spark, root))


def _sum_or_null(c: str, alias: str):
    return F.sum(c).cast("bigint").alias(alias)


def port_type_tonnage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Border and non-border ports compared by count and tonnage (latest reports)."""
    flagged = with_port_type(latest_reports(_ports(spark, root)), _crossings(spark, root))
    out = flagged.groupBy("port_type").agg(
        F.count(F.lit(1)).alias("n_ports"), _sum_or_null("total", "total_tonnage"),
        _sum_or_null("foreign", "foreign_tonnage"), _sum_or_null("imports", "import_tonnage"))
    return out.withColumn("import_share", share_of("import_tonnage", "total_tonnage"))


def trade_balance_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Export-import balance of each port from its latest report, with border flag."""
    flagged = with_port_type(latest_reports(_ports(spark, root)), _crossings(spark, root))
    return flagged.select(
        "port", "port_name", "year", "imports", "exports",
        (F.col("exports") - F.col("imports")).cast("bigint").alias("balance"),
        share_of("exports", "imports").alias("export_import_ratio"), "port_type")


def state_import_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Import dependence per state over the latest reports of ports whose codes appear there."""
    pairs = (_crossings(spark, root)
             .where(F.col("port_code").isNotNull() & F.col("state").isNotNull())
             .select("port_code", "state").distinct())
    latest = latest_reports(_ports(spark, root))
    joined = latest.join(pairs, latest["port"] == pairs["port_code"], "inner")
    out = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_ports"), _sum_or_null("total", "total_tonnage"),
        _sum_or_null("imports", "import_tonnage"))
    return out.withColumn("import_share", share_of("import_tonnage", "total_tonnage"))


def tonnage_change_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in each port's total tonnage."""
    d = _ports(spark, root).distinct()
    w = Window.partitionBy("port").orderBy("year").rangeBetween(-1, -1)
    # count() tells an absent previous year apart from one whose total is NULL.
    d = (d.withColumn("prior_total", F.max("total").over(w))
         .withColumn("_has_prior", F.count(F.lit(1)).over(w) > 0)
         .where("_has_prior"))
    d = d.withColumn("change", (F.col("total") - F.col("prior_total")).cast("bigint"))
    return d.select("port", "year", "total", "prior_total", "change",
                    share_of("change", "prior_total").alias("pct_change"))


def port_rank_by_tonnage(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of ports by total tonnage within each report year.

    Only a few report years exist, so ranking is spread over value ranges of
    each year instead of one sorting task per year.
    """
    d = _ports(spark, root).where(F.col("total").isNotNull()).select("port", "port_name", "year", "total").distinct()
    ranked = dense_rank_desc(d, ["year"], "total", "tonnage_rank")
    return ranked.select("year", "port", "port_name", "total", "tonnage_rank")


def exposed_border_port_trends(spark: SparkSession, root: str, min_share: float = 0.5) -> DataFrame:
    """Truck traffic 2025 against 2024 for import-dependent ports with crossings."""
    latest = latest_reports(_ports(spark, root)).withColumn("import_share", share_of("imports", "total"))
    latest = latest.where((F.col("total") > 0) & F.col("imports").isNotNull() & (F.col("import_share") >= min_share))
    c = with_month(_crossings(spark, root)).where(F.col("port_code").isNotNull())
    is_truck = (fold_measure("measure") == "trucks")
    y = F.year("month_year")
    per_code = c.groupBy("port_code").agg(
        F.sum(F.when(is_truck & (y == 2024), F.col("value"))).cast("bigint").alias("trucks_2024"),
        F.sum(F.when(is_truck & (y == 2025), F.col("value"))).cast("bigint").alias("trucks_2025"))
    joined = latest.join(per_code, latest["port"] == per_code["port_code"], "inner")
    change = F.when(F.col("trucks_2024") != 0,
                    (F.col("trucks_2025") - F.col("trucks_2024")).cast("double") / F.col("trucks_2024").cast("double"))
    return joined.select("port", "port_name", "import_share", "trucks_2024", "trucks_2025",
                         change.alias("change_pct"))


def trucks_per_kiloton(spark: SparkSession, root: str) -> DataFrame:
    """Truck crossings per thousand tons of total tonnage, in the port's report year."""
    latest = latest_reports(_ports(spark, root))
    c = with_month(_crossings(spark, root)).where(F.col("port_code").isNotNull())
    is_truck = (fold_measure("measure") == "trucks") & F.col("month_year").isNotNull()
    trucks = (c.where(is_truck).groupBy("port_code", F.year("month_year").alias("_y"))
              .agg(F.sum("value").cast("bigint").alias("trucks")))
    codes = crossing_codes(_crossings(spark, root))
    present = latest.join(codes, latest["port"] == codes["_code"], "left_semi")
    joined = present.join(trucks, (present["port"] == trucks["port_code"]) & (present["year"] == trucks["_y"]), "left")
    per_kt = F.when((F.col("total") != 0) & F.col("trucks").isNotNull(),
                    F.col("trucks").cast("double") / (F.col("total").cast("double") / 1000.0))
    return joined.select("port", "year", "total", "trucks", per_kt.alias("trucks_per_kiloton"))


# ---------------------------------------------------------------- port_tonnage dashboards

def _tonnage(spark: SparkSession, root: str) -> DataFrame:
    return port_tonnage(_ports(spark, root), _crossings(spark, root))


def top_ports_by_foreign_tonnage(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` port rows with the most foreign tonnage (a top-k report)."""
    t = _tonnage(spark, root).withColumn(
        "foreign_tonnage", F.round(F.col("total_tonnage").cast("double") * F.col("foreign_pct"), 0).cast("bigint"))
    t = t.where(F.col("foreign_tonnage").isNotNull())
    return (t.orderBy(F.desc("foreign_tonnage"), F.asc("port"), F.asc("port_name")).limit(k)
            .select("port", "port_name", "port_type", "foreign_tonnage"))


def top_ranked(df: DataFrame, value: str, k: int, alias: str) -> DataFrame:
    """Rows whose rank by descending ``value`` is at most ``k``, ties kept; NULLs have no rank.

    Each task finds its own ``k`` greatest values, which give the k-th one of all.
    Rows from there on are counted per value, at most ``k`` values, and take their
    rank from these counts. However many rows are tied, they stay where they are.
    """
    kept = df.where(F.col(value).isNotNull())
    least = kept.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
    top = kept.where(F.col(value) >= least)
    ranks, above = [], 0
    for row in sorted(top.groupBy(value).count().collect(), reverse=True):
        ranks.append((row[0], above + 1))
        above += row["count"]
    ranked = df.sparkSession.createDataFrame(ranks, f"_value {df.schema[value].dataType.simpleString()}, {alias} int")
    return top.join(F.broadcast(ranked), F.col(value) == F.col("_value")).drop("_value")


def import_exposure_rank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Port rows ranked by import share, rank <= ``k`` with ties kept."""
    return top_ranked(_tonnage(spark, root), "import_pct", k, "exposure_rank").select("port", "port_name", "import_pct", "exposure_rank")


def share_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Port tonnage rows per share band for each share, split by border flag."""
    t = _tonnage(spark, root)
    metrics = [("foreign", "binned_foreign_pct"), ("domestic", "binned_domestic_pct"),
               ("import", "binned_import_pct"), ("export", "binned_export_pct")]
    stacked = t.select(
        F.col("port_type"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(b).alias("band")) for m, b in metrics]))
        .alias("_m"))
    return (stacked.groupBy(F.col("_m.metric").alias("metric"), F.col("_m.band").alias("band"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("port_type") == "Border", 1)).alias("n_border")))
