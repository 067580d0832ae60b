"""WARC archives: one gzip member per record, written by Spark and read back sequentially.

Pages with equal payloads are stored once: the page with the smallest id is a
response record, the others are revisit records that refer to it.

Archives go through Spark's text sink, so any file system that Spark writes to
will do, and lost or repeated tasks leave no partial files. The sink ends every
row with a separator. A gzip member ends with the high byte of its content's
size, which is 0 below 16 MiB: rows leave that byte out and the separator puts
it back. After a larger record, an empty member provides the 0.

A row holds as many members as fit in a sixteenth of an archive. The sink counts
rows, so archives end near the same number of bytes, however long the pages are,
and a task that reads one back needs memory for that many.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 14
_ROWS = 16  # in an archive
_EMPTY = gzip.compress(b"", mtime=0)


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if there is an ``original``."""
    name = f"<urn:page:{'' if page is None else page}>"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if original is None else http
    head = [f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]') if url else name[1:-1]}", f"WARC-Payload-Digest: sha1:{_sha1(payload)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch], date: str, level: int, row_bytes: int) -> Iterator[pa.RecordBatch]:
    """Gzip members, joined to rows of ``row_bytes`` or one longer member; each row leaves out its last byte, a 0."""
    def row() -> pa.RecordBatch:
        whole = b"".join(members)
        return pa.RecordBatch.from_pydict({"member": [(whole if whole[-1] == 0 else whole + _EMPTY)[:-1]]})

    members, held = [], 0
    for batch in batches:
        for page, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
            member = gzip.compress(_record(page, url, (html or "").encode(), None if original == page else original, date), level, mtime=0)
            if members and held + len(member) > row_bytes:
                yield row()
                members, held = [], 0
            members.append(member)
            held += len(member)
    if members:
        yield row()


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   min_bytes: int = 0, level: int = 6, archive_bytes: int = 64 << 20) -> None:
    """Write every row of ``pages`` as a WARC record below ``path``, a new folder.

    A null payload is empty. Payloads shorter than ``min_bytes`` are always stored
    whole. A page without an id is stored whole and never referred to; one without
    an address has its record's name as address. Other columns are not read. Archives
    hold up to ``archive_bytes``, or more if single records are longer than a
    sixteenth of that.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    digest = F.when(F.col("page").isNotNull() & (F.octet_length("payload") >= min_bytes), F.sha1("payload"))
    repeated = (rows.select("page", digest.alias("digest")).where("digest is not null").groupBy("digest")
                .agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1"))
    (rows.withColumn("digest", digest).join(repeated, "digest", "left").select("page", "url", "payload", "original")
     .mapInArrow(partial(_members, date=date, level=level, row_bytes=archive_bytes // _ROWS), "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", _ROWS).text(path))


class Record(NamedTuple):
    """A record's type, its own and its original's name, and its payload as far as it is stored."""

    kind: str
    name: str
    refers_to: str | None
    url: str | None
    payload_bytes: int
    payload_digest: str | None
    payload: bytes
    sound: bool


_TYPES = dict(zip(Record._fields, (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.bool_())))


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, read and decompressed piece by piece."""
    data = stream.read(_CHUNK)
    while data:
        member, content = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            content.append(member.decompress(data))
            data = member.unused_data or stream.read(_CHUNK)
        if any(content):
            yield b"".join(content)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive from start to end.

    The declared length frames each record's block; a record that doesn't end
    there raises ValueError. ``sound`` tells whether a stored payload has the
    declared digest and length.
    """
    for content in _inflate(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        if not head.startswith(b"WARC/1.") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't end where its length says")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        digest = re.sub("^sha1:", "", fields.get("warc-payload-digest", "")) or None
        kind, size = fields["warc-type"], int(_fields(http).get("content-length", len(payload)))
        yield Record(kind, fields["warc-record-id"].strip("<>"), fields.get("warc-refers-to", "").strip("<>") or None,
                     fields.get("warc-target-uri"), size, digest, payload,
                     kind == "revisit" or (size == len(payload) and digest in (None, _sha1(payload))))


def _read_batches(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f, k) for f, k in _TYPES.items() if payloads or f != "payload"])
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for record in read_records(pa.BufferReader(content.as_buffer())):
                rows.append({n: getattr(record, n) for n in schema.names})
                held += len(record.payload)
                if held > 8 << 20 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives below ``path``, with the fields of ``Record``."""
    schema = "kind string, name string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary, sound boolean"
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_read_batches, payloads=payloads), schema if payloads else schema.replace("payload binary, ", ""))
