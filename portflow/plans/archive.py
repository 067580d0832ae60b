"""Crossings as CSV files in the format they are delivered in, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.session import read_table, store_dir
from portflow.sources.feed import EXPECTED_HEADERS
from portflow.sources.files import drop_columns, normalize_headers, normalize_nulls, scan_csv

COLUMN_TYPES = {"port_code": "bigint", "value": "bigint", "latitude": "double", "longitude": "double"}


def write_csv_archive(crossings: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Replace the archive at ``path`` with all rows of ``crossings``, without their time of receipt.

    NULLs and coordinates that aren't finite become empty fields. Text may hold line
    breaks, so a file is read back by one task; ``rows_per_file`` keeps files small.
    """
    def finite(c: str):
        return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c))

    place = F.concat(F.lit("POINT ("), finite("longitude").cast("string"), F.lit(" "), finite("latitude").cast("string"), F.lit(")"))
    headers = EXPECTED_HEADERS["crossings"]
    columns = [finite(c) if c in ("latitude", "longitude") else F.col(c) for c in (h.lower().replace(" ", "_") for h in headers[:-1])]
    (crossings.select(*[c.cast("string").alias(h) for c, h in zip([*columns, place], headers)])
     .write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an archive, with types, and missing tokens as NULL."""
    schema = ", ".join(f"`{h}` string" for h in EXPECTED_HEADERS["crossings"])
    rows = normalize_headers(drop_columns(normalize_nulls(scan_csv(spark, path, schema, multiline=True)), ["Point"]))
    return rows.select(*[F.col(c).cast(COLUMN_TYPES.get(c, "string")).alias(c) for c in rows.columns])


def crossings_csv_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all crossings as CSV files and load them back."""
    path = f"{store_dir(spark, 'crossings_csv_archive', root)}/csv"
    write_csv_archive(read_table(spark, root, "crossing_counts"), path)
    return read_csv_archive(spark, path)
