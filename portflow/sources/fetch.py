"""Download delivered files to shared landing storage, on the executors.

Each manifest row names a file and its URL. The downloads run inside Spark
tasks (``mapInPandas``), many files in parallel, each streamed in chunks to a
temporary name beside its target and renamed into place only when complete.
A failing URL fails its task and so the job; files landed before stay intact
and no partial file is left under a final name. The landing root is an object
store or HDFS address that Arrow's file systems can write, or a path shared by
all executors.
"""

from __future__ import annotations

import re
import shutil
import urllib.request
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from portflow.session import checkpoint_root, local_path

REPORT_SCHEMA = "dataset string, file_name string, path string, n_bytes bigint"


def landing_place(root: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a landing root; a scheme that Arrow can't write to is an error."""
    if "://" not in root:
        return fs.LocalFileSystem(), local_path(root)
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))


def _land_batches(batches: Iterator[pd.DataFrame], root: str, chunk_bytes: int) -> Iterator[pd.DataFrame]:
    store, folder = landing_place(root)
    store.create_dir(folder, recursive=True)
    for files in batches:
        sizes = []
        for file_name, url in zip(files["file_name"], files["url"]):
            if "/" in file_name or file_name in ("", ".", ".."):
                raise ValueError(f"unsafe file name {file_name!r}")
            part = f"{folder}/{file_name}.{uuid.uuid4().hex}.part"
            try:
                with urllib.request.urlopen(url) as source, store.open_output_stream(part) as target:
                    shutil.copyfileobj(source, target, chunk_bytes)
                sizes.append(store.get_file_info(part).size)
                store.move(part, f"{folder}/{file_name}")
            except BaseException:
                if store.get_file_info(part).type != fs.FileType.NotFound:
                    store.delete_file(part)
                raise
        yield files[["dataset", "file_name"]].assign(path=[f"{root}/{f}" for f in files["file_name"]], n_bytes=sizes)


def fetch_sources(manifest: DataFrame, landing_root: str, parallelism: int | None = None,
                  chunk_bytes: int = 1 << 20) -> DataFrame:
    """Land every manifest file (columns dataset, file_name, url) under ``landing_root``.

    Returns one row per file: dataset, file_name, path and n_bytes landed. The
    report is checkpointed, so the downloads run exactly once however often
    the result is read.
    """
    spark = manifest.sparkSession
    checkpoint_root(spark)
    n = parallelism or max(1, spark.sparkContext.defaultParallelism)
    rows = manifest.select("dataset", "file_name", "url").repartition(n, "file_name")
    root = landing_root.rstrip("/")
    root = local_path(root) if root.startswith("file:") else root
    landing_place(root)  # an unsupported place fails here, before any download
    landed = rows.mapInPandas(partial(_land_batches, root=root, chunk_bytes=chunk_bytes), REPORT_SCHEMA)
    return landed.checkpoint()


# One row (file name and three numbers, about 100 bytes) per read block; a million
# blocks of 128 MB cover about 128 TB of text and broadcast about 100 MB.
MAX_BROADCAST_SPLITS = 1_000_000


def read_landed_lines(spark, paths: dict[str, str]) -> DataFrame:
    """Physical lines of landed files as ``(file_name, line_no, line)``, all JVM-side.

    The text source splits each file into blocks read in parallel and only
    breaks lines at ``\\n``, so a carriage return stays in its line. A line's
    number is the count of lines in the file's earlier blocks plus its
    position within its block: positions come from
    ``monotonically_increasing_id`` (consecutive within a block), block order
    from ``_metadata.file_block_start``. The per-block counts form a small
    table (one row per block) that is broadcast once its size is checked.
    ``file_name`` is the landed name, which is the delivered name.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    if not paths:
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    raw = (spark.read.option("lineSep", "\n").text(sorted(paths.values()))
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(spark)
    blocks = blocks.select("file_name", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).checkpoint()
    if blocks.count() <= MAX_BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    numbered = raw.join(blocks, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                           "line")


def manifest_paths(report: DataFrame) -> dict[str, str]:
    """file_name -> landed path, from a fetch report (one row per file)."""
    return {r.file_name: r.path for r in report.select("file_name", "path").collect()}

