"""Web archives: WARC records packed with their index in ZIP files, written and read in parallel."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.zip_reader import list_members, stored_range
from tablewise.session import read_table, run_folder, saved

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RECORD_NAME = "urn:page:"
#: Bytes of records after which a task closes a package and begins the next.
PACKAGE_BYTES = 64 << 20


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzipped WARC record: a response, or a revisit that leaves out the payload it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{RECORD_NAME}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields after the first line, in lower case, and what follows the blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def read_record(data: bytes) -> dict:
    """The fields of a record; a response's payload is checked against its digest."""
    warc, rest = parse_headers(zlib.decompress(data, 31))
    http, body = parse_headers(rest[: int(warc["content-length"])])
    digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
    if kind == "response" and payload_digest(body) != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")

    def number(name: str) -> int | None:
        page = warc.get(name, "").strip("<>").removeprefix(RECORD_NAME)
        return int(page) if page else None

    return {
        "page_id": number("warc-record-id"),
        "url": warc["warc-target-uri"],
        "payload": body if kind == "response" else None,
        "payload_bytes": int(http["content-length"]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
    }


class PackageWriter:
    """A ZIP file with the records stored as one member, and an index of their offsets as another."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.stream = files.open_output_stream(path)
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.package.open(ARCHIVE, "w", force_zip64=True)
        self.index, self.size = io.StringIO(), 0

    def add(self, page_id: int, record: bytes) -> None:
        self.member.write(record)
        self.index.write(json.dumps({"page_id": page_id, "offset": self.size, "length": len(record)}) + "\n")
        self.size += len(record)

    def close(self) -> None:
        self.member.close()
        self.package.writestr(INDEX, self.index.getvalue())
        self.package.close()
        self.stream.close()


def read_package(files: fs.FileSystem, path: str) -> Iterator[dict]:
    """Records of a package, each read by its own byte range."""
    with files.open_input_file(path) as source:

        def read(offset: int, size: int) -> bytes:
            source.seek(offset)
            return source.read(size)

        members = list_members(read, source.size())
        start, _ = stored_range(read, members[ARCHIVE])
        for line in read(*stored_range(read, members[INDEX])).splitlines():
            entry = json.loads(line)
            yield read_record(read(start + entry["offset"], entry["length"]))


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a WARC record per page into ZIP packages below ``folder``; returns ``(path, records)`` of each package.

    Of pages with equal HTML, the one with the largest ``page_id`` holds the payload and
    the others refer to it; only digests are compared across pages.  A task that is run
    again writes new files; those of the lost attempt are in no returned row.  ``folder``
    must be storage that all executors reach, such as a mounted or an object store.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha1(F.encode(html, "UTF-8"))).alias("digest"))
    holder = rows.groupBy("digest").agg(F.max("page_id").alias("holder"))
    rows = rows.join(holder, "digest").select("page_id", "url", "html", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))

    def write(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        writer, path, records = None, "", 0
        done: Callable = lambda: pa.record_batch([[path], [records]], schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))
        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.wacz", 0
                    writer = PackageWriter(files, path)
                writer.add(row["page_id"], write_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]))
                records += 1
                if writer.size >= package_bytes:
                    writer.close()
                    yield done()
                    writer = None
        if writer is not None:
            writer.close()
            yield done()

    return saved(rows.mapInArrow(write, "path string, records long"))


FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}


def read_archives(packages: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all packages in the column ``path``, which lie below ``folder``.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type,
    refers_to``, or those of ``columns``.
    """
    columns = columns or list(FIELDS)
    schema = pa.schema([(c, FIELDS[c]) for c in columns])

    def read(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for record in read_package(files, path):
                    rows.append({c: record[c] for c in columns})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return packages.select("path").mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages below ``folder`` and read the records' descriptions back, one row per page.

    NULL HTML counts as empty and a NULL URL as ``about:blank``; a page without an id is a
    response that no other refers to; an empty table writes nothing.
    Other columns are ignored.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(write_archives(pages, folder), folder, columns)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` in the shared folder and describe the records read back."""
    folder = run_folder(spark, "web_archive")
    return archive_round_trip(read_table(spark, data_dir, "pages"), folder if "://" in folder else f"file://{folder}")
