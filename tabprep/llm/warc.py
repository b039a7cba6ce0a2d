"""WARC archives of web pages: a writer, and a sequential reader that verifies digests."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.files import locate, new_file
from tabprep.session import materialize, scratch_path, table_path

#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256_000_000
#: Payload bytes from which a repeated payload is written once.
REVISIT_BYTES = 1000
#: The upper half of record ids; the lower half is the page's id.
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "page").int >> 64 << 64
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Text bytes handed back to Spark at a time.
_BATCH_BYTES = 4_000_000


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NAMESPACE | page_id & (1 << 64) - 1)}>"


def page_of(record: str) -> int:
    """The page id in a record id."""
    low = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP headers and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"]
    if url:
        # Control characters would break the header, so they are escaped as in any URL.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO, size: int = 1 << 18) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, read and decompressed in pieces of ``size`` bytes."""
    left = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            left = left or stream.read(size)
            if not left:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(unpacker.decompress(left))
            left = unpacker.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record; a wrong length or digest raises ValueError."""
    for record in members(stream):
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} isn't framed by its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] != "revisit")
        for name, content in checks:
            if name in fields and fields[name] != "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode():
                raise ValueError(f"record {fields.get('warc-record-id')} fails its {name}")
        yield fields, _fields(http), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records = None, "", 0
        for batch in batches:
            for page, url, html, refers_to in zip(*(batch.column(k) for k in range(4))):
                if out is None:
                    path, records = new_file(folder, ".warc.gz"), 0
                    store, name = locate(path)
                    out = store.open_output_stream(name, compression=None)
                out.write(_record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html of every row as WARC records; returns path and records of each archive.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest page_id is written in full and the others as revisits of it.  A null html is an empty payload; a null url is left
    out.  Page ids must be distinct and not null.  ``folder`` is a shared folder, by default
    a new one under the session's checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    # Digests are matched on narrow rows; pages themselves move by their ids, which are even.
    digests = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    first = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
             .where("pages > 1").drop("pages"))
    revisits = digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    return materialize(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
                       .mapInArrow(_write(folder, date), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = locate(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for fields, http, payload in read_records(stream):
                    refers_to = fields.get("warc-refers-to")
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), int(http["content-length"]),
                                 digest, fields["warc-type"], refers_to and page_of(refers_to),
                                 None if refers_to else payload))
                    size += len(payload) + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives in column ``path``, one archive per task.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload,
    also for a revisit), record_type, refers_to (a revisit's page) and payload (null for a revisit).
    """
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long, payload binary")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = write_archives(spark.read.parquet(table_path(base, "pages")))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
