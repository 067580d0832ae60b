"""History of each port's tonnage report across years, as periods with unchanged figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.operators.partitions import values_filter
from portflow.session import checkpoint_root, read_if_present, read_table, store_dir

FIGURES = ["total", "foreign", "domestic", "imports", "exports"]
PERIOD_COLUMNS = ["port", "valid_from", "valid_to", "n_reports", *FIGURES, "is_current"]


def report_periods(reports: DataFrame) -> DataFrame:
    """The longest runs of successive reports with the same figures, NULL equal only to NULL.

    ``reports`` holds one row per port and year. A port has at most one report a
    year, so its window is small. ``years`` lists a period's report years.
    """
    by_port = Window.partitionBy("port").orderBy("year")
    figures = F.struct(*FIGURES)
    starts = (~figures.eqNullSafe(F.lag(figures).over(by_port))).cast("int")
    runs = reports.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_port))
    periods = runs.groupBy("port", "_run", *FIGURES).agg(F.array_sort(F.collect_list("year")).alias("years"))
    last = F.max("_run").over(Window.partitionBy("port"))
    return periods.select("port", F.array_min("years").alias("valid_from"), F.array_max("years").alias("valid_to"),
                          F.size("years").alias("n_reports"), *FIGURES, (F.col("_run") == last).alias("is_current"), "years")


class TonnageHistory:
    """A stored table of periods into which reports are merged, in any order of years.

    Ports are dealt to ``buckets`` partitions. A merge takes the stored periods of
    the touched buckets apart into reports, adds the new ones (a year reported
    again replaces the old report), and rewrites those buckets. Repeating a merge
    changes nothing, so a stopped run is simply run again.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def merge(self, reports: DataFrame) -> None:
        checkpoint_root(self.spark)
        bucket = F.pmod(F.xxhash64("port"), F.lit(self.buckets)).cast("int")
        new = reports.select("port", "year", *FIGURES).distinct()
        schema = report_periods(new).withColumn("bucket", bucket).schema
        stored = read_if_present(self.spark, self.path, schema)
        if stored is not None:
            known = (stored.where(values_filter(new.withColumn("bucket", bucket), "bucket"))
                     .select("port", F.explode("years").alias("year"), *FIGURES))
            new = known.join(new.select("port", "year"), ["port", "year"], "left_anti").unionByName(new)
        merged = report_periods(new).withColumn("bucket", bucket).checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path))

    def periods(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*PERIOD_COLUMNS)


def port_tonnage_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all tonnage reports into the stored history; one row per port and period."""
    history = TonnageHistory(spark, store_dir(spark, "port_tonnage_history", root))
    history.merge(read_table(spark, root, "port_trade_history"))
    return history.periods()
