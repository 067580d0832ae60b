"""Traffic questions over the crossings table: monthly series, rollups and changes.

Every job aggregates first (Spark's partial aggregation collapses the raw rows
inside each task, so a port code holding a large share of the rows costs no
more than any other after the map side) and only then sorts, ranks or windows
the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.dates import month_index, parse_month
from portflow.functions.text import fold_measure, fold_name
from portflow.operators.series import (gaps, monthly_totals, trailing,
                                       value_months_back, with_month)
from portflow.session import read_table

# The twelve measures of the crossings feed, as delivered.
MEASURES = [
    "Personal Vehicles", "Personal Vehicle Passengers", "Pedestrians", "Buses",
    "Bus Passengers", "Trucks", "Truck Containers Loaded", "Truck Containers Empty",
    "Trains", "Train Passengers", "Rail Containers Loaded", "Rail Containers Empty",
]

# Measure categories, keyed by the trimmed, lower-cased measure.
MEASURE_CATEGORIES = {
    "people": ["personal vehicle passengers", "bus passengers", "train passengers", "pedestrians"],
    "vehicles": ["personal vehicles", "buses", "trucks", "trains"],
    "containers": ["truck containers loaded", "truck containers empty",
                   "rail containers loaded", "rail containers empty"],
}


def _crossings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crossing_counts")


def _sum_value(alias: str = "total_count"):
    return F.sum("value").cast("bigint").alias(alias)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- dashboard series

def traffic_by_month_and_type(crossings: DataFrame) -> DataFrame:
    """Total per parsed month and exact measure over all ports; NULLs group."""
    return (crossings.groupBy(parse_month("date").alias("month_year"),
                              F.col("measure").alias("cargo_type"))
            .agg(_sum_value()))


def year_over_year(totals: DataFrame, months: int = 12) -> DataFrame:
    """Add prior_count, abs_change and pct_change against ``months`` calendar months earlier.

    A RANGE frame over the month index finds exactly that calendar month, so
    missing months are not filled and a row-based lag is never used. NULL months
    or types never match.
    """
    prior = value_months_back("total_count", months, keys=["cargo_type"])
    out = totals.withColumn("prior_count", prior)
    out = out.withColumn("abs_change", (F.col("total_count") - F.col("prior_count")).cast("bigint"))
    return out.withColumn("pct_change", _ratio(F.col("abs_change"), F.col("prior_count")))


def monthly_traffic_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard series: total crossings per month and measure over all ports."""
    return traffic_by_month_and_type(_crossings(spark, root))


def traffic_change_yoy(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Each month's total per measure against the same calendar month a year earlier."""
    return year_over_year(traffic_by_month_and_type(_crossings(spark, root)), months).select(
        "month_year", "cargo_type", "total_count", "prior_count", "abs_change", "pct_change")


def monthly_traffic_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly crossings per state and measure."""
    c = with_month(_crossings(spark, root))
    return c.groupBy("state", "month_year", "measure").agg(_sum_value())


def monthly_traffic_by_border(spark: SparkSession, root: str) -> DataFrame:
    """Monthly crossings and reporting ports per border and measure."""
    c = with_month(_crossings(spark, root))
    return (c.groupBy("border", "month_year", "measure")
            .agg(_sum_value(), F.countDistinct("port_code").alias("n_ports")))


def people_vs_vehicles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly movement of people, vehicles and containers, from measure categories."""
    c = with_month(_crossings(spark, root)).where(F.col("month_year").isNotNull())
    m = fold_measure("measure")
    category = None
    for name, members in MEASURE_CATEGORIES.items():
        category = (F.when(m.isin(members), name) if category is None
                    else category.when(m.isin(members), name))
    category = category.otherwise("other")
    return c.groupBy("month_year", category.alias("category")).agg(_sum_value())


def monthly_traffic_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide table per port and month with one count column per measure.

    Written as conditional sums in one aggregation rather than ``pivot`` so the
    column set is fixed and no extra pass discovers pivot values.
    """
    c = with_month(_crossings(spark, root)).where(
        F.col("port_code").isNotNull() & F.col("month_year").isNotNull())
    m = fold_measure("measure")
    keys = [x.lower() for x in MEASURES]
    c = c.where(m.isin(keys)).withColumn("_m", m)
    sums = [F.sum(F.when(F.col("_m") == k, F.col("value"))).cast("bigint").alias(k.replace(" ", "_"))
            for k in keys]
    return c.groupBy("port_code", "month_year").agg(*sums)


def normalized_traffic(crossings: DataFrame) -> DataFrame:
    """Monthly traffic with port names and measures folded before grouping.

    The raw rows are first summed per exact spelling (JVM-side, partially
    aggregated), so the Python Unicode normaliser only sees one row per
    distinct spelling, code, month and measure; the folded groups are then
    re-summed. Sums of sums skip NULLs exactly as one sum would.
    """
    raw = (crossings.groupBy("port_name", "port_code", parse_month("date").alias("month_year"), "measure")
           .agg(F.sum("value").alias("_s")))
    folded = raw.select(fold_name("port_name").alias("name_key"), "port_code", "month_year",
                        fold_measure("measure").alias("cargo_type"), "_s")
    return (folded.groupBy("name_key", "port_code", "month_year", "cargo_type")
            .agg(F.sum("_s").cast("bigint").alias("monthly_count")))


def normalized_monthly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Monthly traffic per port with spelling variants of names and measures merged."""
    return normalized_traffic(_crossings(spark, root))


# ---------------------------------------------------------------- rollups

def traffic_rollup_state_port(spark: SparkSession, root: str) -> DataFrame:
    """Totals per port within state, with state subtotals and a grand total."""
    c = _crossings(spark, root)
    out = (c.rollup("state", "port_code")
           .agg(F.grouping_id().alias("_g"), _sum_value(), F.count(F.lit(1)).alias("n_rows")))
    level = F.when(F.col("_g") == 0, "port").when(F.col("_g") == 1, "state").otherwise("all")
    return out.select(level.alias("level"), "state", "port_code", "total_count", "n_rows")


def traffic_cube_border_measure_year(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every combination of border, measure and year, with all subtotals."""
    c = with_month(_crossings(spark, root)).withColumn("year", F.year("month_year"))
    out = (c.cube("border", "measure", "year")
           .agg(F.grouping_id().cast("int").alias("grouping_id"), _sum_value(),
                F.count(F.lit(1)).alias("n_rows")))
    return out.select("grouping_id", "border", "measure", "year", "total_count", "n_rows")


def port_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last month, months, measures, names and rows per port code."""
    c = with_month(_crossings(spark, root)).where(F.col("port_code").isNotNull())
    return c.groupBy("port_code").agg(
        F.min("month_year").alias("first_month"), F.max("month_year").alias("last_month"),
        F.countDistinct("month_year").alias("n_months"),
        F.countDistinct("measure").alias("n_measures"),
        F.countDistinct("port_name").alias("n_names"),
        F.count(F.lit(1)).alias("n_rows"))


def measure_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Share of each measure in a port's all-time traffic."""
    c = _crossings(spark, root).where(F.col("port_code").isNotNull())
    per = c.groupBy("port_code", "measure").agg(_sum_value())
    port_total = F.sum("total_count").over(Window.partitionBy("port_code")).cast("bigint")
    return (per.withColumn("port_total", port_total)
            .withColumn("share", _ratio(F.col("total_count"), F.col("port_total"))))


def traffic_geo_grid(spark: SparkSession, root: str) -> DataFrame:
    """Yearly traffic per one-degree latitude/longitude cell."""
    c = with_month(_crossings(spark, root)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("month_year").isNotNull())
    return (c.groupBy(F.floor("latitude").cast("int").alias("lat_cell"),
                      F.floor("longitude").cast("int").alias("lon_cell"),
                      F.year("month_year").alias("year"))
            .agg(_sum_value(), F.countDistinct("port_code").alias("n_ports")))


# ---------------------------------------------------------------- per-port comparisons

def _years_by_port(crossings: DataFrame, years: list[int], keys: list[str], require_value: bool) -> DataFrame:
    c = with_month(crossings)
    cond = F.col("port_code").isNotNull() & F.col("month_year").isNotNull()
    if require_value:
        cond = cond & F.col("value").isNotNull()
    c = c.where(cond).withColumn("_y", F.year("month_year")).where(F.col("_y").isin(years))
    return c.groupBy(*keys).agg(*[F.sum(F.when(F.col("_y") == y, F.col("value"))).cast("bigint")
                                  .alias(f"total_{y}") for y in years])


def fastest_growing_ports(spark: SparkSession, root: str, k: int = 10,
                          base_year: int = 2024, year: int = 2025, min_base: int = 10000) -> DataFrame:
    """The ``k`` ports whose total crossings grew most from ``base_year`` to ``year``."""
    t = _years_by_port(_crossings(spark, root), [base_year, year], ["port_code"], True)
    b, n = f"total_{base_year}", f"total_{year}"
    t = (t.withColumn(b, F.coalesce(F.col(b), F.lit(0)).cast("bigint"))
         .withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("bigint"))
         .where(F.col(b) >= min_base)
         .withColumn("growth", (F.col(n) - F.col(b)).cast("double") / F.col(b).cast("double")))
    return t.orderBy(F.desc("growth"), F.asc("port_code")).limit(k).select("port_code", b, n, "growth")


def recovery_vs_2019(spark: SparkSession, root: str) -> DataFrame:
    """2025 traffic relative to 2019 per port and measure."""
    t = _years_by_port(_crossings(spark, root), [2019, 2025], ["port_code", "measure"], False)
    return t.withColumn("recovery_ratio", _ratio(F.col("total_2025"), F.col("total_2019")))


def top_ports_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest ports per month and measure, ties kept (rank, not row number)."""
    t = monthly_totals(_crossings(spark, root), keys=["month_year", "measure", "port_code"])
    w = Window.partitionBy("month_year", "measure").orderBy(F.desc("total_count"))
    return (t.withColumn("port_rank", F.rank().over(w).cast("int"))
            .where(F.col("port_rank") <= k)
            .select("month_year", "measure", "port_code", "total_count", "port_rank"))


def port_share_of_border(spark: SparkSession, root: str) -> DataFrame:
    """Each port's share of its border's monthly traffic per measure."""
    c = _crossings(spark, root).where(F.col("border").isNotNull())
    t = monthly_totals(c, keys=["border", "measure", "port_code"]).withColumnRenamed("total_count", "port_count")
    total = F.sum("port_count").over(Window.partitionBy("border", "month_year", "measure")).cast("bigint")
    return (t.withColumn("border_total", total)
            .withColumn("share", _ratio(F.col("port_count"), F.col("border_total")))
            .select("border", "month_year", "measure", "port_code", "port_count", "border_total", "share"))


# ---------------------------------------------------------------- per-series windows

def _series(spark: SparkSession, root: str) -> DataFrame:
    return monthly_totals(_crossings(spark, root))


def month_over_month_drops(spark: SparkSession, root: str, min_prev: int = 100) -> DataFrame:
    """Port months whose count fell to half or less of the previous calendar month."""
    t = _series(spark, root).withColumn("prev_count", value_months_back("total_count", 1).cast("bigint"))
    t = t.where((F.col("prev_count") >= min_prev) & (F.col("total_count") * 2 <= F.col("prev_count")))
    return t.select("port_code", "measure", "month_year", "total_count", "prev_count",
                    (1 - F.col("total_count").cast("double") / F.col("prev_count").cast("double")).alias("drop_pct"))


def traffic_change_by_port(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Year-over-year change of each port's monthly count per measure."""
    t = _series(spark, root).withColumn("prior_count", value_months_back("total_count", months).cast("bigint"))
    t = t.withColumn("abs_change", (F.col("total_count") - F.col("prior_count")).cast("bigint"))
    return t.select("port_code", "measure", "month_year", "total_count", "prior_count", "abs_change",
                    _ratio(F.col("abs_change"), F.col("prior_count")).alias("pct_change"))


def rolling_12_month_traffic(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Trailing twelve-calendar-month total per port and measure; gaps add nothing."""
    total, n = trailing("total_count", months)
    return (_series(spark, root)
            .select("port_code", "measure", "month_year", "total_count",
                    total.cast("bigint").alias("rolling_total"), n.cast("int").alias("n_months")))


def ytd_cumulative_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date cumulative traffic per port and measure for each month."""
    t = _series(spark, root).withColumn("_y", F.year("month_year"))
    w = (Window.partitionBy("port_code", "measure", "_y").orderBy(month_index("month_year"))
         .rangeBetween(Window.unboundedPreceding, 0))
    return t.select("port_code", "measure", "month_year", "total_count",
                    F.sum("total_count").over(w).cast("bigint").alias("ytd_total"))


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar month's average traffic relative to the series' overall monthly average."""
    t = _series(spark, root).withColumn("month_of_year", F.month("month_year"))
    per = t.groupBy("port_code", "measure", "month_of_year").agg(
        F.avg("total_count").alias("month_avg"), F.count(F.lit(1)).alias("_n"),
        F.sum("total_count").alias("_s"))
    w = Window.partitionBy("port_code", "measure")
    overall = F.sum("_s").over(w).cast("double") / F.sum("_n").over(w).cast("double")
    per = per.withColumn("overall_avg", overall)
    return per.select("port_code", "measure", "month_of_year", "month_avg", "overall_avg",
                      _ratio(F.col("month_avg"), F.col("overall_avg")).alias("seasonal_index"),
                      F.col("_n").cast("int").alias("n_years"))


def missing_report_months(spark: SparkSession, root: str) -> DataFrame:
    """Months a port skipped for a measure between its first and last report."""
    c = with_month(_crossings(spark, root)).where(
        F.col("port_code").isNotNull() & F.col("month_year").isNotNull())
    reported = c.select("port_code", "measure", "month_year").distinct()
    return gaps(reported).select("port_code", "measure", F.col("missing_month"))


def gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line interpolation of months missing inside each series."""
    g = gaps(_series(spark, root), carry=["total_count"])
    frac = ((F.col("missing_idx") - F.col("gap_start_idx")).cast("double")
            / (F.col("gap_end_idx") - F.col("gap_start_idx")).cast("double"))
    a, b = F.col("total_count").cast("double"), F.col("next_total_count").cast("double")
    return g.select("port_code", "measure", F.col("missing_month").alias("month_year"),
                    (a + (b - a) * frac).alias("interpolated"))


def robust_outlier_months(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Months far from the series median by a median-absolute-deviation score."""
    w = Window.partitionBy("port_code", "measure")
    t = _series(spark, root).withColumn("median_count", F.median("total_count").over(w).cast("double"))
    t = t.withColumn("mad", F.median(F.abs(F.col("total_count") - F.col("median_count"))).over(w).cast("double"))
    t = t.withColumn("score", (F.col("total_count") - F.col("median_count")) / (F.lit(1.4826) * F.col("mad")))
    return (t.where((F.col("mad") > 0) & (F.abs(F.col("score")) > threshold))
            .select("port_code", "measure", "month_year", "total_count", "median_count", "mad", "score"))

