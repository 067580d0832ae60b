"""Download large files as byte ranges, side by side on the executors.

Every range is a row, fetched by whichever task has it, and written beside the
landing place as a part of its own. When all ranges of all files are there, one
task per file joins its parts and moves the whole file into place. A range that
fails is fetched again on its own; if it stays unreadable, the job fails before
any file lands.
"""

from __future__ import annotations

import hashlib
import shutil
import time
import urllib.request
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.session import checkpoint_root, local_path
from portflow.sources.fetch import landing_place

RANGE_SCHEMA = "file_name string, range_no int, first_byte bigint, n_bytes bigint, sha256 string"
CHUNK_BYTES = 1 << 20


def served_size(url: str) -> int:
    """The length in bytes that the server states."""
    with urllib.request.urlopen(urllib.request.Request(url, method="HEAD")) as reply:
        return int(reply.headers["Content-Length"])


def read_range(url: str, first: int, length: int) -> Iterator[bytes]:
    """The bytes of one range, piece by piece; a server that can't send ranges sends what comes before it too."""
    request = urllib.request.Request(url, headers={"Range": f"bytes={first}-{first + length - 1}"} if length else {})
    with urllib.request.urlopen(request) as reply:
        skip = 0 if getattr(reply, "status", None) == 206 else first
        if skip and url.startswith("file:"):
            reply.seek(skip)
            skip = 0
        while skip:
            skip -= len(reply.read(min(skip, CHUNK_BYTES))) or skip
        while length:
            piece = reply.read(min(length, CHUNK_BYTES))
            if not piece:
                raise OSError(f"{url} ends {length} bytes early")
            length -= len(piece)
            yield piece


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for name in files["file_name"]:
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"unsafe file name {name!r}")
        yield files.assign(size=[served_size(u) for u in files["url"]])


def _fetch(batches: Iterator[pd.DataFrame], parts: str, attempts: int, pause: float) -> Iterator[pd.DataFrame]:
    store, folder = landing_place(parts)
    store.create_dir(folder, recursive=True)
    for ranges in batches:
        digests = []
        for r in ranges.itertuples():
            for attempt in range(attempts):
                digest, written = hashlib.sha256(), f"{folder}/{uuid.uuid4().hex}"
                try:
                    with store.open_output_stream(written) as target:
                        for piece in read_range(r.url, r.first_byte, r.n_bytes):
                            target.write(piece)
                            digest.update(piece)
                    break
                except OSError:
                    if attempt == attempts - 1:
                        raise
                    time.sleep(pause * 2**attempt)
            store.move(written, f"{folder}/{r.file_name}.{r.range_no}")
            digests.append(digest.hexdigest())
        yield ranges.drop(columns="url").assign(sha256=digests)


def _join(batches: Iterator[pd.DataFrame], parts: str, root: str) -> Iterator[pd.DataFrame]:
    (store, folder), (_, source) = landing_place(root), landing_place(parts)
    store.create_dir(folder, recursive=True)
    for files in batches:
        for f in files.itertuples():
            whole = f"{source}/{f.file_name}.whole.{uuid.uuid4().hex}"
            with store.open_output_stream(whole) as target:
                for n in range(f.n_ranges):
                    with store.open_input_stream(f"{source}/{f.file_name}.{n}") as part:
                        shutil.copyfileobj(part, target, CHUNK_BYTES)
            if store.get_file_info(whole).size != f.size:
                raise OSError(f"{f.file_name} has another length than was served")
            store.move(whole, f"{folder}/{f.file_name}")
        yield files[["file_name"]]


def fetch_in_ranges(manifest: DataFrame, landing_root: str, range_bytes: int = 65_536, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """Land every manifest file (columns file_name, url) under ``landing_root``; one row per range.

    A file is cut into ranges of ``range_bytes`` from its first byte on; the last one
    holds the rest, and an empty file has one range of 0 bytes. A range that can't be
    read is tried ``attempts`` times, after pauses of ``pause`` seconds and more.
    Returns file_name, range_no, first_byte, n_bytes and the range's SHA-256.
    """
    spark = manifest.sparkSession
    checkpoint_root(spark)
    tasks = spark.sparkContext.defaultParallelism
    root = local_path(landing_root.rstrip("/"))
    parts = f"{root}/.ranges-{uuid.uuid4().hex}"
    files = (manifest.select("file_name", "url").repartition(tasks, "file_name")
             .mapInPandas(_sizes, "file_name string, url string, size long")
             .withColumn("n_ranges", F.greatest(F.lit(1), F.ceil(F.col("size") / range_bytes)).cast("int")).checkpoint())
    number = F.explode(F.sequence(F.lit(0), F.col("n_ranges") - 1)).alias("range_no")
    first = F.col("range_no") * F.lit(range_bytes).cast("long")
    ranges = files.select("file_name", "url", "size", number).select(
        "file_name", "url", "range_no", first.alias("first_byte"), F.least(F.lit(range_bytes), F.col("size") - first).alias("n_bytes"))
    fetched = ranges.repartition(4 * tasks, "file_name", "range_no").mapInPandas(
        partial(_fetch, parts=parts, attempts=attempts, pause=pause), RANGE_SCHEMA).checkpoint()
    files.repartition(tasks, "file_name").mapInPandas(partial(_join, parts=parts, root=root), "file_name string").count()
    store, made = landing_place(parts)
    if store.get_file_info(made).type != fs.FileType.NotFound:
        store.delete_dir(made)
    return fetched
