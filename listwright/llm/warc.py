"""WARC archives: writing, normalising monolithic gzip files, reading by offset.

Crawl archives are often compressed as one gzip stream, which can only be read
from its start. The normaliser inflates such a file once, writes every record
as a gzip member of its own and lists the members' offsets in a file beside it,
so later readers can open any record directly. Tasks write under names of their
own and report them; a task that runs again writes new files, and only those of
the successful attempt are read.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.session import saved, scratch_path, ship_package
from listwright.sources.tables import table_path

#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 1000
#: A task starts a new archive after so many bytes of payload.
ARCHIVE_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20
#: Archives are dealt to one task each, beyond so many tasks to several a task.
MOST_TASKS = 10_000
LEVEL = 6

_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _store(folder: str):
    """(file system, path) of a folder that all executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _dealt(paths: DataFrame) -> DataFrame:
    """The paths spread over tasks. Their number is stated, as adaptive execution
    would put rows as small as these into one task."""
    return paths.select("path").repartition(max(1, min(paths.count(), MOST_TASKS)), "path")


def _safe(value: str) -> str:
    """A header value without control characters."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(page_id, url, payload: bytes, original, date: str) -> bytes:
    """One WARC record. With ``original``, the id of the page that has the same
    payload, it is a revisit that keeps only the HTTP headers."""
    revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _safe(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<{_ID}{original}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if revisit else None, "Content-Type": "application/http;msgtype=response"}
    block = (_HTTP % len(payload)).encode() + (b"" if revisit else payload)
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _write_rows(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        out, size = None, 0
        for batch in batches:
            for page_id, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    raw = store.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0)
                payload = (html or "").encode()
                out.write(record(page_id, url, payload, original, date))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to gzip archives under ``folder``, each one
    stream, and return their paths. Of equal payloads of at least 1000 bytes that of
    the largest page_id is a response and the others revisit it; smaller ones and
    NULLs, which are empty, are responses."""
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"),
                        F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.when(F.octet_length(html) >= REVISIT_BYTES, F.sha1(html.cast("binary")))
                        .alias("digest"))
    shared = saved(rows.filter("digest IS NOT NULL").groupBy("digest")
                   .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                   .filter("n > 1").select("digest", "original"), "shared-payloads")
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return saved(rows.join(shared, "digest", "left")
                 .select("page_id", "url", "html", original.alias("original"))
                 .mapInArrow(_write_rows(folder, date), "path string"), "archives")


def _records(stream) -> Iterator[tuple[bytes, int]]:
    """(header block, body length) of each record in an inflated stream; the caller
    reads the body and the four bytes after it before asking for the next."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
        head.append(b"\r\n")
        block = b"".join(head)
        yield block, int(re.search(rb"(?im)^content-length:\s*(\d+)", block)[1])


def _normalise_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column(0).to_pylist():
            store, path = _store(source)
            target = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz"
            offset, index = 0, []
            with store.open_input_stream(path, compression=None) as raw, \
                    store.open_output_stream(target, compression=None) as out:
                stream = gzip.GzipFile(fileobj=raw)
                for head, length in _records(stream):
                    member, start, left = zlib.compressobj(LEVEL, wbits=31), offset, length + 4
                    offset += out.write(member.compress(head)) or 0
                    while left and (data := stream.read(min(left, CHUNK_BYTES))):
                        offset += out.write(member.compress(data)) or 0
                        left -= len(data)
                    offset += out.write(member.flush()) or 0
                    index.append({"offset": start, "length": offset - start})
            with store.open_output_stream(f"{target}.index", compression=None) as out:
                out.write("".join(json.dumps(row) + "\n" for row in index).encode())
            yield pa.RecordBatch.from_pydict({"path": [target], "records": [len(index)]})


def normalise_archives(paths: DataFrame) -> DataFrame:
    """Rewrite gzip archives so that every record is its own member. ``paths`` has a
    column ``path``; the result has the new archives' ``path`` and their number of
    ``records``, and ``<path>.index`` lists each record's offset and length. Files
    of one or of many members are read alike, in bounded memory."""
    ship_package(paths.sparkSession)
    return saved(_dealt(paths).mapInArrow(_normalise_rows, "path string, records long"),
                 "members")


def _field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", head)
    return found and found[1].decode()


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix(f"<{_ID}").removesuffix(">")
    return int(digits) if digits else None


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column(0).to_pylist():
            store, path = _store(source)
            with store.open_input_stream(f"{path}.index", compression=None) as lines:
                index = [json.loads(line) for line in lines.read().splitlines()]
            with store.open_input_file(path) as archive:
                for row in index:
                    data = zlib.decompress(archive.read_at(row["length"], row["offset"]), wbits=31)
                    head, _, rest = data.partition(b"\r\n\r\n")
                    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                    kind, full = _field(head, "WARC-Type"), int(_field(http, "Content-Length"))
                    digest = base64.b32decode(_field(head, "WARC-Payload-Digest")[5:]).hex()
                    if kind == "response" and sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {row['offset']} in {path}")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_page(_field(head, "WARC-Record-ID"))], pa.int64()),
                         pa.array([_field(head, "WARC-Target-URI")], pa.string()),
                         pa.array([payload if kind == "response" else None], pa.binary()),
                         pa.array([full], pa.int64()), pa.array([digest]), pa.array([kind]),
                         pa.array([_page(_field(head, "WARC-Refers-To"))], pa.int64())],
                        names=["page_id", "url", "payload", "payload_bytes", "payload_digest",
                               "record_type", "refers_to"])


def read_archives(members: DataFrame) -> DataFrame:
    """One row per record of normalised archives: page_id, url, payload (NULL for a
    revisit), payload_bytes and payload_digest of the full payload, record_type, and
    refers_to, the page that a revisit repeats. A damaged payload raises an error."""
    return _dealt(members).mapInArrow(
        _read_rows, "page_id long, url string, payload binary, payload_bytes long, "
        "payload_digest string, record_type string, refers_to long")


def run_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives and list the records read back."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = write_archives(pages, scratch_path(spark, "warc"))
    return read_archives(normalise_archives(archives)).drop("url", "payload")
