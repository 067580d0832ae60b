"""Catalog tables: databases with explicit locations, table replacement and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portflow.session import sql_string, warehouse
from portflow.sources.releases import Releases, drop_relation, replace_view

REPORTING_DATABASE = "reporting"
STAGING_DATABASE = "staging"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create ``name`` if absent, in the warehouse folder or at ``location``; return the name."""
    place = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{place}")
    return name


def table_path(spark: SparkSession, table: str, database: str) -> str:
    """Where a table's files lie: always the same folder, so that a session with a new catalog replaces them too."""
    return f"{warehouse(spark)}/portflow/tables/{database}/{table}"


def replace_table(df: DataFrame, table: str, database: str) -> DataFrame:
    """Replace a table's schema and rows with ``df``; return a scan of the new table.

    The rows are written beside the old ones, and then the table's view is switched
    in one step. Whenever a run stops, the table has all its old or all its new rows.
    Old and new rows take turns in two folders, so repeated runs don't pile up.
    """
    spark, qualified = df.sparkSession, f"`{database}`.`{table}`"
    versions = Releases(spark, table_path(spark, table, database), keep=2)

    def show(version: int) -> None:
        replace_view(spark, database, table, f"SELECT * FROM parquet.`{versions.path('rows', version)}`")

    current = versions.current()
    if current is not None:
        show(current)  # a run that stopped before its switch may have left the view at the folder written next
    version = versions.next()
    versions.write(df, "rows", version)
    versions.make_current(version)
    show(version)
    return spark.table(qualified)


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by bare or qualified name."""
    return spark.table(f"`{database}`.`{name}`" if database else name)


def normalized_columns(columns: list[str]) -> list[str]:
    """Staging column names: blanks replaced by '_', lower-cased; collisions raise."""
    names = [c.replace(" ", "_").lower() for c in columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {columns}")
    return names


def create_table_from_schema(spark: SparkSession, schema, table: str, database: str,
                             varchar: int = 4096) -> None:
    """Drop and recreate an empty Parquet table shaped like ``schema``.

    String columns become ``VARCHAR(varchar)``, which Spark enforces on insert.
    """
    ensure_database(spark, database)
    cols = []
    for f, name in zip(schema.fields, normalized_columns([f.name for f in schema.fields])):
        t = f"VARCHAR({varchar})" if f.dataType.simpleString() == "string" else f.dataType.simpleString()
        cols.append(f"`{name}` {t}")
    qualified = f"`{database}`.`{table}`"
    drop_relation(spark, qualified)
    path = table_path(spark, table, database)
    spark.createDataFrame([], schema).toDF(*normalized_columns(schema.names)).write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE TABLE {qualified} ({', '.join(cols)}) USING parquet LOCATION {sql_string(path)}")


def over_cap(df: DataFrame, cap: int):
    """True for rows holding a string longer than ``cap`` code points."""
    from pyspark.sql import functions as F

    cond = F.lit(False)
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            cond = cond | F.coalesce(F.char_length(F.col(f"`{f.name}`")) > cap, F.lit(False))
    return cond


def bulk_load(df: DataFrame, table: str, database: str, rejects_path: str, varchar: int = 4096) -> tuple[int, int]:
    """Recreate ``table`` from ``df``'s schema and load its rows by column position.

    Rows holding a string over the cap are written to ``rejects_path`` instead
    of failing the load. Each write reads only its own rows, and the counts come
    from what was written. Returns (rows loaded, rows rejected).
    """
    spark = df.sparkSession
    create_table_from_schema(spark, df.schema, table, database, varchar)
    too_long = over_cap(df, varchar)
    df.where(too_long).write.mode("overwrite").parquet(rejects_path)
    df.where(~too_long).write.insertInto(f"`{database}`.`{table}`")
    return scan_table(spark, table, database).count(), spark.read.schema(df.schema).parquet(rejects_path).count()
