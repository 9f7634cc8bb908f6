"""WARC archives as a Spark data source, and archiving of pages without repeated payloads.

``spark.read.format("warc")`` plans one partition for each archive file. Each record's headers are parsed
first; records that pushed-down filters on the type or another header rule out are skipped, and a
payload is decompressed only when the schema asks for it. Records are gzip members whose length stands
in the member's own header, so a skipped record is never decompressed beyond its headers. Archives of
other writers, compressed or not, are read as well.

Files are opened through Arrow's file systems, so a path can name a shared folder or a remote store.
"""

from __future__ import annotations

import json
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopscope.llm.shared import attach_groups, pinned
from shopscope.session import scratch_path

SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
#: Column and header of the fields that filters can use.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
COMMITTED = "_committed.json"
FILE_BYTES = 256 << 20
_HEAD = 64 << 10
# Identification, method, flags (extra field), time, level, system, extra length; then the subfield "WL" with the member's length.
_MEMBER = struct.Struct("<2sBBIBBH2sHQ")


def pack_member(data: bytes) -> bytes:
    """A gzip member that states its own length."""
    press = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = press.compress(data) + press.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return _MEMBER.pack(b"\x1f\x8b", 8, 4, 0, 0, 255, 12, b"WL", 8, _MEMBER.size + len(body)) + body


def format_record(row: dict, date: str) -> bytes:
    """One record with an HTTP block. A revisit keeps the HTTP headers and leaves the payload out."""
    response = row["record_type"] == "response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"" if response else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", "Content-Type: application/http;msgtype=response"]
    if not response:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{row['refers_to']}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> tuple[dict[str, str], int]:
    """The headers at the start of a record, with lower-case names, and where its block starts."""
    end = head.index(b"\r\n\r\n")
    fields = (line.partition(":") for line in head[:end].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, end + 4


def _headers(start: bytes, whole: callable, at: int = 0) -> tuple[dict[str, str], int]:
    """The headers from ``at`` on. The whole record is read only if its first bytes don't hold them all."""
    return parse_headers((start if b"\r\n\r\n" in start[at:] else whole())[at:])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class ReadAhead:
    """A stream that is read in long runs, so that many short records cost few reads and no byte twice."""

    def __init__(self, stream: pa.NativeFile, run: int = 256 << 10):
        self.stream, self.run, self.at, self.first, self.held = stream, run, 0, 0, b""

    def size(self) -> int:
        return self.stream.size()

    def tell(self) -> int:
        return self.at

    def seek(self, at: int) -> None:
        self.at = at

    def read(self, n: int) -> bytes:
        skipped = self.at - self.first
        if not 0 <= skipped <= len(self.held):
            self.first, self.held, skipped = self.at, b"", 0
        missing = skipped + n - len(self.held)
        if missing > 0:
            self.stream.seek(self.first + len(self.held))
            self.held = self.held[skipped:] + self.stream.read(max(missing, self.run))
            self.first, skipped = self.at, 0
        data = self.held[skipped:skipped + n]
        self.at += len(data)
        return data


def _records(stream: ReadAhead) -> Iterator[tuple[bytes, callable]]:
    """For each record its first bytes, and a function that gives all of them; the stream then stands behind it."""
    size, at = stream.size(), 0
    while at < size:
        stream.seek(at)
        start = stream.read(_HEAD)
        if start[:2] != b"\x1f\x8b":  # not compressed
            start = start.lstrip(b"\r\n") if start[:1] in b"\r\n" else start
            if not start:
                return
            at = min(size, stream.tell()) - len(start)
            while b"\r\n\r\n" not in start and (more := stream.read(len(start))):
                start += more
            headers, block = parse_headers(start)
            length = block + int(headers["content-length"])

            def whole(at: int = at, length: int = length) -> bytes:
                stream.seek(at)
                return stream.read(length)

            yield start, whole
            at += length + 4
        elif start[3] == 4 and start[12:14] == b"WL":
            length = _MEMBER.unpack_from(start)[-1]

            def whole(at: int = at, length: int = length) -> bytes:
                stream.seek(at + _MEMBER.size)
                return zlib.decompress(stream.read(length - _MEMBER.size - 8), -15)

            yield zlib.decompressobj(-15).decompress(start[_MEMBER.size:], _HEAD), whole
            at += length
        else:  # a member of unknown length has to be decompressed to find its end
            press, parts, data = zlib.decompressobj(31), [], start
            while data and not press.eof:
                parts.append(press.decompress(data))
                data = b"" if press.eof else stream.read(1 << 20)
            at = stream.tell() - len(press.unused_data)
            record = b"".join(parts)
            yield record, lambda record=record: record


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN filters on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, root = _open(self.path)
        listed = posixpath.join(root, COMMITTED)
        if system.get_file_info(listed).type == fs.FileType.File:
            with system.open_input_stream(listed) as f:
                names = json.loads(f.read())
        else:
            names = [i.base_name for i in system.get_file_info(fs.FileSelector(root)) if re.search(r"\.warc(\.gz)?$", i.base_name)]
        return [ArchiveFile(posixpath.join(self.path, n)) for n in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        system, path = _open(partition.path)
        arrow, rows, held = to_arrow_schema(self.schema), [], 0
        with system.open_input_file(path) as stream:
            for start, whole in _records(ReadAhead(stream)):
                row = self._row(start, whole)
                if row is not None:
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                if len(rows) >= 1000 or held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    def _row(self, start: bytes, whole: callable) -> dict | None:
        headers, block = _headers(start, whole)
        row = {c: headers.get(h) for c, h in HEADERS.items()}
        row |= {c: row[c] and row[c].strip("<>") for c in ("record_id", "refers_to")}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if any(row[c] not in values for c, values in self.wanted.items()):
            return None
        http = headers.get("content-type", "").startswith("application/http")
        if "payload_bytes" in self.schema.names:
            inner, at = _headers(start, whole, block) if http else ({}, 0)
            row["payload_bytes"] = int(inner.get("content-length", int(headers["content-length"]) - at))
        if "payload" in self.schema.names and row["record_type"] != "revisit":
            body = whole()[block:block + int(headers["content-length"])]
            row["payload"] = body[body.index(b"\r\n\r\n") + 4:] if http else body
        return row


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each attempt of a task writes files of its own; the commit lists those that count."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(posixpath.join(root, files[-1]), compression=None)
                out.write(pack_member(format_record(batch.slice(i, 1).to_pylist()[0], self.date)))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(posixpath.join(root, COMMITTED)) as f:
            f.write(json.dumps([n for m in messages if m for n in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        for name in (n for m in messages if m for n in m.files):
            system.delete_file(posixpath.join(root, name))


class WarcDataSource(DataSource):
    """``format("warc")``: reads and writes a folder of archives. Declare a schema without ``payload`` to skip payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column as 32 upper-case base-32 letters: five hex digits make four of them."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """A WARC record for each page. Of equal payloads the smallest id is the response, others revisit it.

    Payloads under ``least`` bytes are always responses. A null html is an empty payload. A null id
    comes last; a page that repeats the response's id is a response too. An empty table gives none.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    made = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    made = made.withColumns({"payload_digest": base32_sha1(F.col("payload")), "payload_bytes": F.length("payload").cast("long")})
    groups = made.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    found = attach_groups(made, pinned(groups), "payload_digest", "copies", F.coalesce("page_id", F.lit(0)).cast("string"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(c: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))

    return found.select(name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
                        "payload_digest", "payload_bytes", F.when(revisit, name("first")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))


def page_of(record: str) -> Column:
    """The page id in a record id."""
    return F.regexp_extract(record, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")


def write_archive(found: DataFrame, path: str) -> None:
    found.sparkSession.dataSource.register(WarcDataSource)
    found.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all archives in a folder, with all columns or those named."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    parts = [c for c in SCHEMA.split(", ") if columns is None or c.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(parts)).load(path)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return scratch_path(spark, f"warc-{uuid.uuid4().hex}")
