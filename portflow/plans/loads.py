"""Loading pipelines: the monthly refresh and the restartable per-file crossings load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.plans.marts import port_description, port_monthly_traffic, port_tonnage
from portflow.sources.catalog import REPORTING_DATABASE, STAGING_DATABASE, over_cap
from portflow.sources.feed import dataset_of
from portflow.sources.fetch import fetch_sources, manifest_paths, read_landed_lines
from portflow.sources.ingest import CROSSINGS_FIELDS, loadable, prepare_dataset, unloadable
from portflow.sources.releases import Releases, source_label
from portflow.session import read_if_present, read_table, store_dir, work_dir

DATASETS = ["crossings", "ports"]
DONE_SCHEMA = "file_name string, n_rows long"
MART_TABLES = ["port_tonnage", "port_monthly_traffic", "port_description"]


def refresh_release(spark: SparkSession, manifest: DataFrame, landing_root: str, releases: Releases, varchar: int = 4096) -> int:
    """Fetch every source and publish all tables built from them as one release; return its number.

    A release holds staged tables ``crossings`` and ``ports``, the three reporting
    tables, and per dataset its typed snapshot, the records that couldn't be typed
    and those with text over the staging limit. It becomes current only when all
    tables are written. Sources that already have a release add none. Landed lines are
    numbered once and stored as columns, since every later step reads some of them.
    """
    report = fetch_sources(manifest, landing_root)
    paths = manifest_paths(report)
    expected = {r.file_name for r in manifest.select("file_name").collect()}
    if set(paths) != expected:
        raise RuntimeError(f"files not landed: {sorted(expected - set(paths))}")
    stored = f"{work_dir(spark, 'refresh_release')}/lines"
    read_landed_lines(spark, paths).write.parquet(stored)
    lines = spark.read.schema("file_name string, line_no long, line string").parquet(stored)
    source = source_label(lines)
    made = releases.made_from(source)
    if made is not None:
        return made

    release, staged = releases.next(), {}
    for dataset in DATASETS:
        typed = prepare_dataset(lines.where(dataset_of("file_name") == dataset), dataset)
        snapshot = releases.write(loadable(typed, dataset), f"{dataset}_snapshot", release)
        releases.write(unloadable(typed), f"{dataset}_quarantine", release)
        typed.unpersist()
        rows = snapshot.drop("file_name", "line_no")
        too_long = over_cap(rows, varchar)
        releases.write(rows.where(too_long), f"{dataset}_too_long", release)
        staged[dataset] = releases.write(rows.where(~too_long), dataset, release)
    crossings, ports = staged["crossings"], staged["ports"]
    releases.write(port_tonnage(ports, crossings), "port_tonnage", release)
    releases.write(port_monthly_traffic(crossings), "port_monthly_traffic", release)
    releases.write(port_description(crossings, ports), "port_description", release)
    releases.make_current(release, source)
    return release


def release_report(releases: Releases, only: int | None = None) -> DataFrame:
    """Rows of each staged and reporting table in every release, and which release is current."""
    current, counts = releases.current(), []
    for release in sorted({r.release for r in releases.log()} if only is None else {only}):
        counts += [(release, t, releases.read(t, release).count(), release == current) for t in DATASETS + MART_TABLES]
    return releases.spark.createDataFrame(counts, "release int, table_name string, n_rows bigint, is_current boolean")


def refresh_all(spark: SparkSession, manifest: DataFrame, landing_root: str, publish_root: str,
                staging_db: str = STAGING_DATABASE, reporting_db: str = REPORTING_DATABASE) -> DataFrame:
    """Monthly refresh: fetch every source, then replace the staging and reporting tables together.

    See ``refresh_release``. The tables are catalog views of the current release, so
    a stop at any point leaves all of them as they were, and a repeated run changes
    nothing. Returns (table_name, n_rows) after the run.
    """
    releases = Releases(spark, f"{publish_root.rstrip('/')}/releases")
    release = refresh_release(spark, manifest, landing_root, releases)
    if release != releases.current():
        releases.make_current(release)
    releases.create_views({t: staging_db for t in DATASETS} | {t: reporting_db for t in MART_TABLES})
    return release_report(releases, release).select("table_name", "n_rows")


def publish_table_releases(spark: SparkSession, manifest: DataFrame, landing_root: str, publish_root: str) -> DataFrame:
    """Refresh before and after the latest publication; rows of each table in each release.

    The first release has the files published before the latest ones, the second has
    all of them. A repeated run finds both and adds none.
    """
    releases = Releases(spark, f"{publish_root.rstrip('/')}/releases")
    latest = manifest.agg(F.max("published_at")).scalar()
    refresh_release(spark, manifest.where(F.col("published_at") < latest), f"{landing_root}/earlier", releases)
    refresh_release(spark, manifest, f"{landing_root}/all", releases)
    return release_report(releases)


class RestartableCrossingsLoad:
    """Append crossings files in publication order to a target, resuming after a stop.

    ``target/`` and ``quarantine/`` are Parquet tables partitioned by
    ``file_name``; ``done/`` holds one small JSON record per finished file.
    Pending files are loaded in groups, so the number of Spark jobs doesn't grow
    with the number of files. A group's rows are written with dynamic partition
    overwrite, which replaces whatever a stopped run left of its files, and only
    then are its files recorded as done. A new run skips recorded files and loads
    the rest, so any sequence of stops and restarts ends with every file's rows
    exactly once.
    """

    def __init__(self, spark: SparkSession, store: str, group_files: int = 1000):
        self.spark = spark
        self.store = store.rstrip("/")
        self.group_files = group_files
        self.target = f"{self.store}/target"
        self.quarantine = f"{self.store}/quarantine"
        self.done_path = f"{self.store}/done"

    def _done(self) -> DataFrame:
        done = read_if_present(self.spark, self.done_path, DONE_SCHEMA, "json")
        return self.spark.createDataFrame([], DONE_SCHEMA) if done is None else done

    def pending(self, feed_files: DataFrame) -> list:
        """Files not loaded yet, in publication order; only their names reach the driver."""
        return (feed_files.where(F.col("dataset") == "crossings").select("file_name", "published_at")
                .join(self._done(), "file_name", "left_anti").orderBy("published_at", "file_name").collect())

    def load_files(self, feed_lines: DataFrame, file_names: list[str]) -> None:
        """Load a group of files and record them together; a file without a good record counts 0 rows."""
        typed = prepare_dataset(feed_lines.where(F.col("file_name").isin(file_names)), "crossings")
        try:
            good, names = F.col("reason").isNull(), [f.name for f in CROSSINGS_FIELDS]
            for rows, path in ((typed.where(good).select("line_no", *names, "file_name"), self.target),
                               (typed.where(~good).select("line_no", "reason", "raw", "file_name"), self.quarantine)):
                # Rows of one file are brought together first; otherwise every task would write a small file of its own for each.
                (rows.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("file_name").parquet(path))
            counts = typed.groupBy("file_name").agg(F.count(F.when(good, 1)).alias("n_rows"))
            listed = self.spark.createDataFrame([(f,) for f in file_names], "file_name string")
            (listed.join(counts, "file_name", "left").select("file_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
             .coalesce(1).write.mode("append").json(self.done_path))
        finally:
            typed.unpersist()

    def run(self, feed_files: DataFrame, feed_lines: DataFrame, max_files: int | None = None) -> int:
        """Load pending files in order (at most ``max_files``); return how many were loaded."""
        todo = [f.file_name for f in self.pending(feed_files)][:max_files]
        for start in range(0, len(todo), self.group_files):
            self.load_files(feed_lines, todo[start:start + self.group_files])
        return len(todo)

    def report(self, feed_files: DataFrame) -> DataFrame:
        """One row per finished file: file_name, published_at and rows stored."""
        return (self._done().join(feed_files.select("file_name", "published_at"), "file_name")
                .select("file_name", "published_at", "n_rows"))

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.target)


def restartable_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered crossings files that earlier runs haven't loaded; rows stored per file."""
    job = RestartableCrossingsLoad(spark, store_dir(spark, "restartable_feed_load", root))
    files = read_table(spark, root, "feed_files")
    job.run(files, read_table(spark, root, "feed_lines"))
    return job.report(files)
