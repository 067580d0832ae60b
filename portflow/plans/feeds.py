"""Jobs over delivered CSV files: parsing, delivery checks, type inference and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.sources.column_types import ColumnTypes
from portflow.sources.feed import (EXPECTED_HEADERS, classified_records, clean_lines, dataset_of,
                                   record_fields)
from portflow.sources.ingest import (CROSSINGS_FIELDS, PORTS_FIELDS, infer_types, ingest_dataset, publish_datasets)
from portflow.session import read_table, store_dir


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every well-formed record, paired with its header column name."""
    return record_fields(classified_records(_lines(spark, root)))


def ragged_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    c = classified_records(_lines(spark, root)).where(F.col("kind") == "ragged")
    return c.select("file_name", "line_no", "n_fields", "n_expected", F.col("text").alias("raw"))


def feed_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, blank lines, repeated headers, good and ragged records."""
    lines = _lines(spark, root)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    kinds = classified_records(lines).groupBy("file_name").agg(
        F.count(F.when(F.col("kind") == "blank", 1)).alias("n_blank"),
        F.count(F.when(F.col("kind") == "header_repeat", 1)).alias("n_header_repeats"),
        F.count(F.when(F.col("kind") == "good", 1)).alias("n_records"),
        F.count(F.when(F.col("kind") == "ragged", 1)).alias("n_ragged"))
    return (per_file.join(kinds, "file_name", "left")
            .select("file_name", dataset_of("file_name").alias("dataset"), "n_lines",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["n_blank", "n_header_repeats", "n_records", "n_ragged"]]))


def feed_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each file's header against its dataset's expected columns."""
    cleaned = clean_lines(_lines(spark, root))
    per_file = cleaned.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("_h"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("had_bom"))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.bool_or("had_cr"), F.lit(False)).alias("crlf"))
    ds = dataset_of("file_name")
    expected = F.lit(None).cast("array<string>")
    for name, cols in EXPECTED_HEADERS.items():
        expected = F.when(ds == name, F.array(*[F.lit(c) for c in cols])).otherwise(expected)
    expected = F.coalesce(expected, F.array().cast("array<string>"))
    header = F.split(F.coalesce(F.col("_h"), F.lit("")), ",", -1)
    d = per_file.select("file_name", ds.alias("dataset"), header.alias("_hdr"), expected.alias("_exp"),
                        "has_bom", "crlf")
    status = (F.when(F.col("_hdr") == F.col("_exp"), "same")
              .when(F.array_sort("_hdr") == F.array_sort("_exp"), "reordered")
              .otherwise("different"))
    return d.select(
        "file_name", "dataset", status.alias("status"),
        F.filter("_exp", lambda x: ~F.array_contains(F.col("_hdr"), x)).alias("missing_columns"),
        F.filter("_hdr", lambda x: ~F.array_contains(F.col("_exp"), x)).alias("extra_columns"),
        "has_bom", "crlf")


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """A column type per dataset and column from all delivered values."""
    return infer_types(record_fields(classified_records(_lines(spark, root))))


def column_type_history(spark: SparkSession, root: str) -> DataFrame:
    """After which files a column's inferred type changed; only files that earlier runs haven't read are read."""
    types = ColumnTypes(spark, store_dir(spark, "column_type_history", root))
    types.add(_lines(spark, root))
    return types.history()


def ingest_crossings_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed crossings snapshot from the delivered crossings files, bad records quarantined."""
    result = ingest_dataset(_lines(spark, root), "crossings", store_dir(spark, "ingest_crossings_feed", root))
    return result.snapshot.select("file_name", "line_no", *[f.name for f in CROSSINGS_FIELDS])


def ingest_ports_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed port tonnage snapshot from the delivered ports files, bad records quarantined."""
    result = ingest_dataset(_lines(spark, root), "ports", store_dir(spark, "ingest_ports_feed", root))
    return result.snapshot.select("file_name", "line_no", *[f.name for f in PORTS_FIELDS])


def publish_feed_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Publish every delivered dataset as a typed snapshot; one row per dataset and column."""
    return publish_datasets(_lines(spark, root), store_dir(spark, "publish_feed_datasets", root))


def discover_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets present in the delivery manifest, one per name before the first dot."""
    files = read_table(spark, root, "feed_files")
    return files.groupBy(dataset_of("file_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_files"), F.max("published_at").alias("last_published_at"))
