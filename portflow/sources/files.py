"""File-level sources and sinks: headed CSV, Parquet snapshots and landing listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.sources.feed import MISSING_TOKENS
from portflow.sources.releases import Releases


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema=None, multiline: bool = False) -> DataFrame:
    """Read headed, comma-separated UTF-8 files; every column is text unless ``schema`` says otherwise.

    A doubled quote inside a quoted field is a literal quote. ``multiline``
    lets a quoted field hold newlines but makes each file one task, so it is
    off by default.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "FAILFAST").option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn the missing-value tokens into NULL in every string column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.when(~c.isin(list(tokens)), c).alias(f.name) if f.dataType.simpleString() == "string" else c)
    return df.select(*cols)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns that must be present; raise when one is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are missing: {missing}")
    return df.drop(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to lower case with blanks as '_'; raise on a collision."""
    from portflow.sources.catalog import normalized_columns

    return df.toDF(*normalized_columns(df.columns))


def publish_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Replace the snapshot ``<root>/<name>.parquet``; return where its rows lie.

    The new rows are written beside the old ones and become current in one step.
    """
    versions = Releases(df.sparkSession, f"{root.rstrip('/')}/{name}.parquet", keep=2)
    version = versions.next()
    versions.write(df, "rows", version)
    versions.make_current(version)
    return versions.path("rows", version)


def scan_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current rows of a published snapshot with their stored schema."""
    return Releases(spark, f"{root.rstrip('/')}/{name}.parquet", keep=2).read("rows")


def list_landed_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets stored under ``root`` as ``<name>.parquet`` folders or files, one row each.

    Lists file paths only (no contents are read) and keeps the first path
    segment under the root that ends in ``.parquet``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path"))
    from portflow.session import local_path

    base = root.rstrip("/")
    bare = local_path(base)
    start = F.locate(bare + "/", F.col("path")) + F.lit(len(bare) + 1)
    rel = F.col("path").substr(start, F.lit(1 << 20))
    first = F.substring_index(rel, "/", 1)
    return (files.select(first.alias("entry")).where(F.col("entry").endswith(".parquet"))
            .select(F.regexp_replace("entry", "\\.parquet$", "").alias("table_name"),
                    F.concat(F.lit(base + "/"), F.col("entry")).alias("path"))
            .distinct())
