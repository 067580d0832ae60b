"""Typed ingest of delivered CSV records, with quarantine and snapshot publishing.

Records come from :mod:`portflow.sources.feed`. Fields are matched to target
columns by header name (a file may put ``Point`` anywhere), missing-value
tokens become NULL, and each typed field is validated with a regular
expression before casting, so text such as ``1,234``, ``1d`` or ``2024-01``
never turns into a number silently. A record with the wrong field count or a
field failing its type goes to quarantine with a reason instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.session import case_sensitive, checkpoint_root
from portflow.sources.feed import (EXPECTED_HEADERS, classified_records, dataset_of, file_headers,
                                   missing_to_null, record_fields)
from portflow.sources.files import publish_snapshot, scan_snapshot
from portflow.sources.releases import Releases

INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
INTEGER_WITH_ZERO_FRACTION = "^[+-]?[0-9]+(\\.0*)?\\z"
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
BOOLEAN_PATTERN = "(?i)^(true|false)\\z"


@dataclass(frozen=True)
class Field:
    """One target column: source header name, output name and kind."""

    header: str
    name: str
    kind: str  # 'text', 'bigint', 'bigint_zero_fraction' or 'double'


CROSSINGS_FIELDS = [
    Field("Port Name", "port_name", "text"),
    Field("State", "state", "text"),
    Field("Port Code", "port_code", "bigint"),
    Field("Border", "border", "text"),
    Field("Date", "date", "text"),
    Field("Measure", "measure", "text"),
    Field("Value", "value", "bigint"),
    Field("Latitude", "latitude", "double"),
    Field("Longitude", "longitude", "double"),
]
CROSSINGS_DROPPED = ["Point"]

PORTS_FIELDS = [
    Field("PORT", "port", "bigint_zero_fraction"),
    Field("PORT NAME", "port_name", "text"),
    Field("YEAR", "year", "bigint_zero_fraction"),
    Field("TOTAL", "total", "bigint_zero_fraction"),
    Field("FOREIGN", "foreign", "bigint_zero_fraction"),
    Field("DOMESTIC", "domestic", "bigint_zero_fraction"),
    Field("IMPORTS", "imports", "bigint_zero_fraction"),
    Field("EXPORTS", "exports", "bigint_zero_fraction"),
    Field("LATITUDE1", "latitude1", "double"),
    Field("LONGITUDE1", "longitude1", "double"),
]


def normalize_header(name: str) -> str:
    """Column name of a header: lower-cased, blanks replaced by '_'."""
    return name.replace(" ", "_").lower()


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for a raw field that is already NULL for missing tokens."""
    if kind == "text":
        return raw, F.lit(True)
    if kind == "bigint":
        value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    elif kind == "bigint_zero_fraction":
        value = F.when(raw.rlike(INTEGER_WITH_ZERO_FRACTION), F.regexp_extract(raw, "^([+-]?[0-9]+)", 1).try_cast("bigint"))
    elif kind == "double":
        value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    else:
        raise ValueError(kind)
    return value, raw.isNull() | value.isNotNull()


def check_headers(headers: DataFrame, dataset: str, required: list[str]) -> None:
    """Raise when a file of ``dataset`` lacks a required header column.

    Only the header table (one row per file) reaches the driver.
    """
    missing = F.filter(F.array(*[F.lit(h) for h in required]), lambda h: ~F.array_contains("header", h))
    bad = (headers.where(dataset_of("file_name") == dataset)
           .select("file_name", missing.alias("missing")).where(F.size("missing") > 0).collect())
    if bad:
        detail = "; ".join(f"{r.file_name} lacks {', '.join(r.missing)}" for r in bad)
        raise ValueError(f"{dataset} files without expected columns: {detail}")


def typed_records(classified: DataFrame, dataset: str, fields: list[Field],
                  normalized_names: bool = False) -> DataFrame:
    """Typed rows of one dataset with a quarantine ``reason`` (NULL when loadable).

    Fields are found by header name, exactly or, with ``normalized_names``,
    after lower-casing and replacing blanks with '_' on both sides.
    Output: file_name, line_no, one column per field, reason, raw.
    """
    recs = classified.where((dataset_of("file_name") == dataset) & F.col("kind").isin("good", "ragged"))
    if normalized_names:
        recs = recs.withColumn("header", F.transform("header", lambda h: F.lower(F.regexp_replace(h, " ", "_"))))
    # Known values, raw fields and typed ones are columns in turn, so that none is worked out anew wherever it is used.
    recs = recs.withColumn("_known", F.transform("fields", missing_to_null))
    place = {f.name: F.array_position("header", F.lit(normalize_header(f.header) if normalized_names else f.header)) for f in fields}
    recs = recs.select("file_name", "line_no", "kind", "text", *[F.get("_known", p.cast("int") - 1).alias(f"_raw_{name}") for name, p in place.items()])
    typed = {f.name: _typed(F.col(f"_raw_{f.name}"), f.kind) for f in fields}
    recs = recs.select("*", *[value.alias(name) for name, (value, _) in typed.items()], *[ok.alias(f"_ok_{name}") for name, (_, ok) in typed.items()])
    reason = F.when(F.col("kind") == "ragged", "ragged")
    for name in typed:
        reason = reason.when(~F.col(f"_ok_{name}"), f"bad_{name}")
    return recs.select("file_name", "line_no", *typed, reason.alias("reason"), F.col("text").alias("raw"))


@dataclass
class IngestResult:
    snapshot: DataFrame
    quarantine: DataFrame
    snapshot_path: str
    quarantine_path: str


DATASET_FIELDS = {"crossings": CROSSINGS_FIELDS, "ports": PORTS_FIELDS}


def prepare_dataset(feed_lines: DataFrame, dataset: str) -> DataFrame:
    """Validate headers, then type one dataset's records (persisted for the two writes).

    Nothing is written, so a refresh can validate every dataset before it
    overwrites any published snapshot. The typed rows are kept in the
    executors' memory and disk; a lost executor's share is recomputed from
    the input.
    """
    if dataset not in DATASET_FIELDS:
        raise ValueError(f"unknown dataset {dataset!r}")
    checkpoint_root(feed_lines.sparkSession)
    # Same files as "name before the first dot equals dataset", written so the scan can skip the rest.
    feed_lines = feed_lines.where(F.col("file_name").startswith(f"{dataset}."))
    # Crossings fields are matched by their exact header; ports by the normalised column name.
    headers, required = file_headers(feed_lines), EXPECTED_HEADERS[dataset]
    if dataset == "ports":
        headers = headers.withColumn("header", F.transform("header", lambda h: F.lower(F.regexp_replace(h, " ", "_"))))
        required = [normalize_header(h) for h in required]
    check_headers(headers, dataset, required)
    return typed_records(classified_records(feed_lines), dataset, DATASET_FIELDS[dataset],
                         normalized_names=(dataset == "ports")).persist()


def loadable(typed: DataFrame, dataset: str) -> DataFrame:
    """The records of a typed dataset that can be loaded, with the file and line they come from."""
    return typed.where(F.col("reason").isNull()).select("file_name", "line_no", *[f.name for f in DATASET_FIELDS[dataset]])


def unloadable(typed: DataFrame) -> DataFrame:
    """The other records as delivered, each with a reason."""
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "raw")


def publish_dataset(typed: DataFrame, dataset: str, out_root: str) -> IngestResult:
    """Replace a dataset's snapshot and quarantine together; until both are written, the old ones stay.

    They lie below ``<out_root>/<dataset>.parquet``, where :class:`Releases` finds the current ones.
    """
    versions = Releases(typed.sparkSession, f"{out_root.rstrip('/')}/{dataset}.parquet", keep=2)
    version = versions.next()
    snapshot = versions.write(loadable(typed, dataset), "snapshot", version)
    quarantine = versions.write(unloadable(typed), "quarantine", version)
    versions.make_current(version)
    typed.unpersist()
    return IngestResult(snapshot, quarantine, versions.path("snapshot", version), versions.path("quarantine", version))


def ingest_dataset(feed_lines: DataFrame, dataset: str, out_root: str) -> IngestResult:
    """Parse, type and publish one dataset from delivered lines.

    The typed records are computed once (persisted), then written twice: the loadable
    rows replace the dataset's snapshot and the rest its quarantine, with file, line
    and reason.
    """
    return publish_dataset(prepare_dataset(feed_lines, dataset), dataset, out_root)


def value_summary(value: str) -> list[Column]:
    """Aggregates that tell a column's type; those of several files combine by sum and ``bool_and``."""
    v = F.col(value)
    checks = {"all_integer": v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull(),
              "all_decimal": v.rlike(DECIMAL_PATTERN), "all_boolean": v.rlike(BOOLEAN_PATTERN)}
    return [F.count(v).alias("n_values"), F.count(F.when(v.isNull(), 1)).alias("n_nulls"),
            *[F.bool_and(F.when(v.isNotNull(), check)).alias(name) for name, check in checks.items()]]


def inferred_type() -> Column:
    """The type that a summary stands for."""
    return (F.when(F.col("n_values") == 0, "double").when(F.col("all_integer"), "bigint")
            .when(F.col("all_decimal"), "double").when(F.col("all_boolean"), "boolean").otherwise("string"))


def infer_types(fields: DataFrame) -> DataFrame:
    """Infer a type per (dataset, column_name) from all values, as a schema-less ingest would.

    ``fields`` holds file_name, column_name and value. One aggregation checks
    every rule for every column at once.
    """
    f = fields.select(dataset_of("file_name").alias("dataset"), "column_name", missing_to_null("value").alias("v"))
    return (f.groupBy("dataset", "column_name").agg(*value_summary("v"))
            .select("dataset", "column_name", inferred_type().alias("inferred_type"), "n_values", "n_nulls"))


def publish_datasets(feed_lines: DataFrame, out_root: str) -> DataFrame:
    """Publish every delivered dataset, whatever its name and columns, with types inferred from its values.

    Each dataset's records replace its snapshot below ``out_root``, which
    :func:`~portflow.sources.files.scan_snapshot` reads; until the new rows are all
    written, the old ones stay. Its columns are those of all its files (without
    ``Point`` for crossings), NULL where a file lacks them. Records with a wrong
    field count become the snapshot ``records`` below ``<out_root>/_ragged``.
    Returns one row per dataset and column: type, rows, NULLs and distinct values.
    Names that differ only in case are columns of their own; to read such a snapshot,
    set ``spark.sql.caseSensitive``. Parsed records are written once and read back, since inference and the
    snapshots both need them; only the list of columns reaches the driver.
    """
    spark = feed_lines.sparkSession
    checkpoint_root(spark)
    records = classified_records(feed_lines).where(F.col("kind").isin("good", "ragged")).withColumn("dataset", dataset_of("file_name")).checkpoint()
    ragged = records.where(F.col("kind") == "ragged").select("dataset", "file_name", "line_no", F.col("text").alias("raw"))
    publish_snapshot(ragged, f"{out_root}/_ragged", "records")
    columns: dict[str, list] = {}
    for row in infer_types(record_fields(records)).orderBy("dataset", "column_name").collect():
        if (row.dataset, row.column_name) != ("crossings", "Point"):
            columns.setdefault(row.dataset, []).append(row)

    profiles = []
    for dataset, found in columns.items():
        def typed(column):
            raw = missing_to_null(F.try_element_at("fields", F.array_position("header", F.lit(column.column_name)).cast("int")))
            known = F.when(F.array_contains("header", column.column_name), raw)
            return (known if column.inferred_type == "string" else known.cast(column.inferred_type)).alias(column.column_name)

        name = quote(dataset, safe=" ")
        counts = [f(f"c{i}").alias(f"{what}{i}") for i in range(len(found)) for what, f in (("known", F.count), ("distinct", F.count_distinct))]
        with case_sensitive(spark):
            rows = records.where((F.col("dataset") == dataset) & (F.col("kind") == "good"))
            publish_snapshot(rows.select(*map(typed, found)), out_root, name)
            n = scan_snapshot(spark, out_root, name).toDF(*[f"c{i}" for i in range(len(found))]).agg(F.count(F.lit(1)).alias("n"), *counts).first()
        profiles += [(dataset, c.column_name, c.inferred_type, n["n"], n["n"] - n[f"known{i}"], n[f"distinct{i}"]) for i, c in enumerate(found)]
    return spark.createDataFrame(profiles, "dataset string, column_name string, data_type string, n_rows long, n_nulls long, n_distinct long")


def published_snapshot(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The current snapshot of a dataset that ``publish_dataset`` wrote."""
    return Releases(spark, f"{root.rstrip('/')}/{dataset}.parquet", keep=2).read("snapshot")
