"""Tables that are replaced together, and never by halves.

A release is one version of a set of tables. Each table of a release is written
to a folder of its own, and a release becomes current by one record that is
appended to a log, which is a single small file. Readers look up the current
release once and read all tables from it, so they never see old and new tables
mixed, and a run that stops at any point leaves the release before it in place.
The next run takes the same number again and replaces what was left.

Below ``root``:

* ``log/``: one JSON record per switch; the latest one names the current release
* ``tables/<table>/release=<n>/``: the rows of a table in a release
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from portflow.session import read_if_present

LOG_SCHEMA = "entry long, release int, source string"


class Releases:
    """The releases below ``root``.

    All releases stay readable, unless ``keep`` limits them: then each one takes the
    folders of the release ``keep`` before it, so that readers of the current one and
    of its ``keep - 2`` predecessors aren't disturbed. One run at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError("the current release can't be overwritten")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def log(self) -> list[Row]:
        """All switches in order; one row per switch reaches the driver."""
        log = read_if_present(self.spark, f"{self.root}/log", LOG_SCHEMA, "json")
        return [] if log is None else log.orderBy("entry").collect()

    def current(self) -> int | None:
        """The number of the current release, if there is one."""
        log = self.log()
        return log[-1].release if log else None

    def next(self) -> int:
        """The number of the release to write next. A release that was never made current doesn't count."""
        return max((r.release for r in self.log()), default=0) + 1

    def made_from(self, source: str) -> int | None:
        """The release that was made from ``source``, if any."""
        return next((r.release for r in self.log() if r.source == source), None)

    def path(self, table: str, release: int) -> str:
        return f"{self.root}/tables/{table}/release={release % self.keep if self.keep else release}"

    def write(self, df: DataFrame, table: str, release: int) -> DataFrame:
        """Write a table of a release that isn't current yet, and read it back."""
        if release == self.current():
            raise ValueError(f"release {release} is in use")
        df.write.mode("overwrite").parquet(self.path(table, release))
        return self.read(table, release)

    def make_current(self, release: int, source: str = "") -> None:
        """Switch all tables to ``release`` at once; also returns to an earlier one."""
        log = self.log()
        source = source or next((r.source for r in log if r.release == release), "")
        record = self.spark.createDataFrame([(len(log) + 1, release, source)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def read(self, table: str, release: int | None = None) -> DataFrame:
        """A table of ``release``, or of the current one. To read several tables, look up the release once."""
        release = release if release is not None else self.current()
        if release is None:
            raise LookupError(f"nothing was released below {self.root}")
        return self.spark.read.parquet(self.path(table, release))

    def create_views(self, databases: Mapping[str, str]) -> None:
        """Catalog views of the tables that ``databases`` names, each in its database.

        A view looks up the current release whenever it is queried. All views thus
        switch together, and only files of that release are read.
        """
        for table, database in databases.items():
            columns = ", ".join(f"`{c}`" for c in self.read(table).columns)
            current = f"SELECT max_by(release, entry) FROM json.`{self.root}/log`"
            replace_view(self.spark, database, table, f"SELECT {columns} FROM parquet.`{self.root}/tables/{table}` WHERE release = ({current})")


def drop_relation(spark: SparkSession, qualified: str) -> None:
    """Drop the table or view of that name, if there is one."""
    if spark.catalog.tableExists(qualified):
        kind = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {qualified}")


def replace_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Define a view anew in one step; a table of that name makes way for it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType != "VIEW":
        drop_relation(spark, qualified)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {query}")


def source_label(lines: DataFrame) -> str:
    """A label that is equal for equal delivered lines, in whatever order they are read."""
    line = F.xxhash64("file_name", "line_no", "line")
    found = lines.agg(F.count("*").alias("n"), F.bit_xor(line).alias("a"), F.bit_xor(F.xxhash64(line)).alias("b")).first()
    return f"{found.n}:{found.a}:{found.b}"
