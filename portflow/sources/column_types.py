"""How the column types of delivered datasets change as files arrive.

What a file contributes to the type of a column fits in a small summary: its
numbers of values and NULLs, and whether all values are integers, decimals or
booleans. Summaries of several files combine into that of all their values, so a
new file never causes older ones to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.session import read_if_present
from portflow.sources.feed import classified_records, dataset_of, missing_to_null, record_fields
from portflow.sources.ingest import inferred_type, value_summary

SUMMARY_SCHEMA = "file_name string, column_name string, n_values long, n_nulls long, all_integer boolean, all_decimal boolean, all_boolean boolean"


class ColumnTypes:
    """Type summaries per file and column, kept below ``store``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.path = spark, f"{store.rstrip('/')}/summaries"

    def summaries(self) -> DataFrame:
        stored = read_if_present(self.spark, self.path, SUMMARY_SCHEMA)
        return self.spark.createDataFrame([], SUMMARY_SCHEMA) if stored is None else stored

    def add(self, feed_lines: DataFrame) -> int:
        """Summarise the files that aren't stored yet; return how many there were.

        They are stored by a single output file, so a stopped run leaves all of them or none.
        A file without any field has one row without a column.
        """
        names = feed_lines.select("file_name").distinct().join(self.summaries(), "file_name", "left_anti")
        new = [r.file_name for r in names.collect()]
        if new:
            lines = feed_lines.where(F.col("file_name").isin(new))
            fields = record_fields(classified_records(lines)).withColumn("v", missing_to_null("value"))
            found = fields.groupBy("file_name", "column_name").agg(*value_summary("v"))
            listed = self.spark.createDataFrame([(n,) for n in new], "file_name string")
            listed.join(found, "file_name", "left").repartition(1).write.mode("append").parquet(self.path)
        return len(new)

    def history(self) -> DataFrame:
        """One row per column and file after which the column's type is new or another one."""
        column = Window.partitionBy("dataset", "column_name").orderBy("file_name")
        so_far = column.rowsBetween(Window.unboundedPreceding, 0)
        rows = self.summaries().where("column_name is not null").withColumn("dataset", dataset_of("file_name"))
        rows = rows.select("dataset", "column_name", "file_name", *[F.sum(c).over(so_far).alias(c) for c in ("n_values", "n_nulls")],
                           *[F.bool_and(c).over(so_far).alias(c) for c in ("all_integer", "all_decimal", "all_boolean")])
        rows = rows.withColumn("new_type", inferred_type()).withColumn("old_type", F.lag("new_type").over(column))
        return (rows.where(~F.col("new_type").eqNullSafe(F.col("old_type")))
                .select("dataset", "column_name", "file_name", "old_type", "new_type", "n_values", "n_nulls"))
