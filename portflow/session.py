"""Session-level helpers: where jobs keep their durable working files.

Jobs that publish snapshots, keep streaming checkpoints or cut lineage write
below the shared folder the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session; only a local session without one (tests,
a laptop) gets a fresh temporary folder, because a machine-local folder is
useless to executors on other hosts.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, a cluster-wide mount) before running portflow jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portflow-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/portflow/{job}/{uuid.uuid4().hex}"


def warehouse(spark: SparkSession) -> str:
    """The warehouse folder, which a cluster must have on shared storage.

    Its default is a folder on the machine that started the session, which
    executors on other machines don't see.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("spark.sql.warehouse.dir is not set; point it at shared storage (HDFS, S3, a cluster-wide mount)")
    return folder


def store_dir(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of ``job`` for the inputs under ``root``: a later run finds what earlier ones stored."""
    return f"{warehouse(spark)}/portflow/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path (other paths unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def read_table(spark: SparkSession, root: str, name: str):
    """Scan the Parquet dataset ``<root>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema, source: str = "parquet") -> DataFrame | None:
    """Scan ``path``, or return None if nothing was ever written there.

    Only a missing path means "nothing yet": any other error must stop the job,
    since a writer that took it for an empty table would drop what is stored.
    """
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def case_sensitive(spark: SparkSession) -> AbstractContextManager[None]:
    """Tell column names apart by case until the block ends; what reads such columns must run inside it."""
    return _setting(spark, "spark.sql.caseSensitive", "true")


def unsorted_writes(spark: SparkSession, partitions: int) -> AbstractContextManager[None]:
    """Write tables of up to ``partitions`` partitions without sorting each task's rows by partition first.

    A task then keeps one open file per partition instead of all its rows. Spark sorts
    the rest as soon as it reaches the number set, so that is one more.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(partitions + 1))


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
