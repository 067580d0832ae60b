"""Staging loads and partitioned exports of the published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import parse_month
from portflow.sources.catalog import STAGING_DATABASE, bulk_load
from portflow.sources.compaction import TARGET_BYTES, PartitionedFolder
from portflow.session import read_table, store_dir, work_dir

# Staging table fed by each published snapshot.
STAGING_TABLES = {"crossings": "crossing_counts", "ports": "port_trade"}


def load_staging_tables(spark: SparkSession, root: str, database: str = STAGING_DATABASE,
                        varchar: int = 4096) -> DataFrame:
    """Recreate staging tables crossings and ports and load the snapshots into them."""
    rejects = work_dir(spark, "load_staging_tables")
    rows = []
    for table, snapshot in STAGING_TABLES.items():
        loaded, rejected = bulk_load(read_table(spark, root, snapshot), table, database,
                                     f"{rejects}/{table}_rejected.parquet", varchar)
        rows.append((table, loaded, rejected))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_rejected bigint")


def export_partitioned(crossings: DataFrame, path: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Write crossings into ``path`` partitioned by year and month of the parsed month.

    Only partitions present in the input are replaced (dynamic partition
    overwrite), so a rerun rewrites the same partitions instead of adding rows.
    Each month is spread over as many writers as its row count needs at
    ``rows_per_file`` rows per file (from a per-month count, one row per
    month, broadcast), so a large month is written by many tasks and a small
    one by one. Returns the rows per written partition, read back.
    """
    m = parse_month("date")
    out = crossings.withColumn("year", F.year(m)).withColumn("month", F.month(m))
    sizes = out.groupBy(F.col("year").alias("_y"), F.col("month").alias("_m")).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_files"))
    n_months = sizes.count()
    sized = out.join(F.broadcast(sizes) if n_months <= 100_000 else sizes,
                     F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m")), "left")
    sized = sized.drop("_y", "_m")
    spread = F.pmod(F.xxhash64(*crossings.columns), F.col("_files"))
    (sized.repartition("year", "month", spread).drop("_files")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    back = crossings.sparkSession.read.schema(out.schema).parquet(path)
    written = out.select("year", "month").distinct()
    counts = back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(written, [counts["year"].eqNullSafe(written["year"]),
                                 counts["month"].eqNullSafe(written["month"])], "left_semi")


def crossings_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish crossings as a Parquet folder partitioned by year and month."""
    path = f"{store_dir(spark, 'crossings_partitioned_export', root)}/crossings_by_month"
    return export_partitioned(read_table(spark, root, "crossing_counts"), path)


def crossings_compaction(spark: SparkSession, root: str, target: int = TARGET_BYTES) -> DataFrame:
    """Export crossings by month into files of about ``target`` bytes; rows and files of each month afterwards.

    The export is a copy of its own, so that readers of the published one keep their files.
    """
    crossings = read_table(spark, root, "crossing_counts")
    path = f"{store_dir(spark, 'crossings_compaction', root)}/crossings_by_month"
    export_partitioned(crossings, path)
    schema = crossings.schema.add("year", "integer").add("month", "integer")
    folder = PartitionedFolder(spark, path, schema, ["year", "month"])
    folder.compact(target)
    files = folder.files().groupBy("year", "month").agg(F.count("*").cast("int").alias("n_files"))
    rows = folder.read().groupBy("year", "month").agg(F.count("*").alias("n_rows"))
    same = rows["year"].eqNullSafe(files["year"]) & rows["month"].eqNullSafe(files["month"])
    return rows.join(files, same).select(rows["year"], rows["month"], "n_rows", "n_files")
