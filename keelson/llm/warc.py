"""WARC archives: writing pages as records and reading the archives back.

An archive is a run of gzip members, one per record. Spark's text writer puts
each member down as it is, with a zero byte as the line separator. A member's
last byte, the top of its length, is zero for records under 16 MB and is left
to the separator, so the files are plain ``.warc.gz`` data. After a longer record
the separator stays as padding, which gzip readers pass over.

A payload that several pages share is stored once, in the ``response`` of the
largest ``page_id``; the others become ``revisit`` records that refer to it and
keep the HTTP header with the payload's length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import work_path
from keelson.llm.batches import arrow_schema, map_batches
from keelson.operators.workers import ship_package

CHUNK = 1 << 16
# An archive takes no more records once it holds so many bytes, as a reader gets it whole.
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit without the payload."""
    digest = _digest(hashlib.sha1(payload).digest())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{_digest(hashlib.sha1(block).digest())}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class Record(NamedTuple):
    """What a record says, and its payload where the reader was asked to keep it."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes | None


class _Members:
    """Reads gzip members one after another, holding no more than a chunk or two."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed = stream, b""

    def begin(self) -> bool:
        """Go to the next member, past any padding; False at the end of the archive."""
        while True:
            self.packed = self.packed.lstrip(b"\0") or self.stream.read(CHUNK)
            if not self.packed:
                return False
            if self.packed[0]:
                self.zip, self.plain = zlib.decompressobj(31), bytearray()
                return True

    def _more(self) -> bool:
        if self.zip.eof:
            return False
        data = self.packed or self.stream.read(CHUNK)
        if not data:
            raise ValueError("archive ends within a record")
        self.plain += self.zip.decompress(data, CHUNK)
        self.packed = self.zip.unused_data if self.zip.eof else self.zip.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything before ``mark``, which is read as well."""
        start = 0
        while (at := self.plain.find(mark, start)) < 0:
            start = max(0, len(self.plain) - len(mark))
            if not self._more():
                raise ValueError("record ends within its header")
        found = bytes(self.plain[:at])
        del self.plain[: at + len(mark)]
        return found

    def exactly(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.plain and not self._more():
                raise ValueError("record is shorter than its Content-Length")
            piece = bytes(self.plain[:size])
            del self.plain[:size]
            size -= len(piece)
            if piece:
                yield piece

    def finish(self) -> None:
        """Check that the record's closing lines, and nothing else, are left."""
        while self._more():
            pass
        if self.plain != b"\r\n\r\n":
            raise ValueError("record is longer than its Content-Length")


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[Record]:
    """Records of an archive in order; raises ``ValueError`` on wrong framing or digests."""
    members = _Members(stream)
    while members.begin():
        headers = _fields(members.until(b"\r\n\r\n"))
        size = int(headers["content-length"])
        head = members.until(b"\r\n\r\n")
        block, payload, kept = hashlib.sha1(head + b"\r\n\r\n"), hashlib.sha1(), []
        for piece in members.exactly(size - len(head) - 4):
            block.update(piece)
            payload.update(piece)
            if keep_payload:
                kept.append(piece)
        members.finish()
        told = [(headers["warc-block-digest"], block)]
        if headers["warc-type"] == "response":
            told.append((headers["warc-payload-digest"], payload))
        if any(name != "sha1:" + _digest(real.digest()) for name, real in told):
            raise ValueError(f"digest of {headers['warc-record-id']} is wrong")
        yield Record(headers, _fields(head), b"".join(kept) if keep_payload else None)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", size: int = ARCHIVE_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as archives under ``path``, which must not exist yet.

    A null html is an empty payload. Rows that share payload and the largest id
    are all responses. Only the digests of repeated payloads take part in the
    search for the response, so a payload held by many pages is counted where it lies.
    An archive takes no more records once it holds about ``size`` bytes.
    """
    ship_package(pages.sparkSession)
    body = F.coalesce("html", F.lit("")).alias("html")
    rows = pages.select("page_id", "url", body).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (
        rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(shared, "digest", "left")
    refers = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    written = 0

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal written
        members, archives = [], []
        for i, u, h, r in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
            members.append(record(i, u, h.encode(), r, date).removesuffix(b"\0"))
            archives.append(written // size)
            written += len(members[-1]) + 1
        return pa.RecordBatch.from_pydict({"member": pa.array(members, pa.binary()), "archive": pa.array(archives, pa.int64())})

    packed = map_batches(rows.select("page_id", "url", "html", refers.alias("refers_to")), "html", pack, "member binary, archive bigint")
    lines = packed.select(F.col("member").cast("string").alias("value"), "archive")
    lines.write.partitionBy("archive").option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    ship_package(spark)
    out = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    schema = arrow_schema(out)

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def rows(archive: memoryview) -> Iterator[tuple]:
        for r in read_records(io.BytesIO(archive), keep_payload=False):
            h = r.headers
            yield (
                number(h["warc-record-id"]), int(r.http["content-length"]), h["warc-payload-digest"].removeprefix("sha1:"),
                h["warc-type"], number(h.get("warc-refers-to")),
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found = list(rows(archive.as_buffer()))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return archives.select("content").mapInArrow(read, out)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared working folder and read every record back."""
    path = work_path(pages.sparkSession, "warc", uuid.uuid4().hex)
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
