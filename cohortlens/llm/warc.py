"""WARC archives as a Spark data source.

``register(spark)`` adds the format ``warc``. A read plans one partition for each group of files up
to ``target_bytes``. Filters on the record type and on header columns are pushed into the reader: it
parses a record's headers first, and the payload of a record that no query row needs is passed over: it
is unpacked in small pieces, but never held or turned into a row. A read with option ``payload`` set to
``false`` passes over all payloads.

A write puts the records of each partition into a file of its own, one compressed member for each
record. Files become visible under their final names only after all tasks have succeeded, so tasks
that are repeated after a lost executor leave no second copy.

Paths may be local or shared folders, or any store that Arrow's file systems open (``s3://``,
``gs://``, ``hdfs://``).

Archives of other writers may hold any record types. Only blocks of the content type ``application/http``
have HTTP headers before their payload; those of others, such as DNS answers, are payload as a whole.
Payloads are returned as stored, compressed ones too. A file that ends inside a record is an error.

Defined results: null header values are left out and read back as null; a null payload is written
as an empty one. Line breaks and other control characters in header values are percent-encoded. An
empty table makes no file, and an empty folder is an empty table.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

#: Column -> WARC header. ``payload_bytes`` is the length of the stored payload. A revisit stores none and
#: names its length in the HTTP headers that it repeats (null if it does not).
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_URI_HEADERS = ("record_id", "refers_to")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_digest(payload: bytes) -> str:
    """The upper-case base32 SHA-1 that archives label payloads with."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _base32(digest: str) -> str:
    """A SHA-1 in base32, given so or in hexadecimal."""
    return base64.b32encode(bytes.fromhex(digest)).decode() if re.fullmatch("[0-9a-fA-F]{40}", digest) else digest


def _open_store(path: str):
    """The Arrow file system of a path, and the path in it."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def encode_record(row: Row) -> bytes:
    """One record as a compressed member. Responses carry the payload, revisits only its headers."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit and row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            value = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", row[column])
            value = f"sha1:{_base32(value)}" if column == "payload_digest" else f"<{value}>" if column in _URI_HEADERS else value
            lines.append(f"{header}: {value}")
    if revisit:
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


class _Members(io.RawIOBase):
    """The decompressed bytes of a file of gzip members, in one stream."""

    def __init__(self, source: BinaryIO):
        self._source, self._unpacker, self._left = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, out: memoryview) -> int:
        while True:
            if self._unpacker.eof:
                self._left, self._unpacker = self._unpacker.unused_data, zlib.decompressobj(31)
            chunk = self._left or self._source.read(1 << 18)
            self._left = b""
            if not chunk:
                return 0
            data = self._unpacker.decompress(chunk, len(out))
            self._left = self._unpacker.unconsumed_tail
            if data:
                out[: len(data)] = data
                return len(data)


def read_records(stream: io.BufferedReader, wanted: list[tuple[str, frozenset]], payloads: bool) -> Iterator[tuple]:
    """The records of an open archive that fit ``wanted``: (column, allowed values) for headers."""
    columns = {header.lower(): column for column, header in HEADERS.items()}
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        found: dict[str, str] = {}
        length, http = 0, False
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode(errors="replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            if name == "content-length":
                length = int(value)
            elif name == "content-type":
                http = value.lower().startswith("application/http")
            elif name in columns:
                column = columns[name]
                found[column] = value.strip("<>") if column in _URI_HEADERS else value.removeprefix("sha1:") if column == "payload_digest" else value
        if all(found.get(column) in values for column, values in wanted):
            size, payload = None, None
            while http and length > 0:  # the headers end with an empty line, or with the block
                line = stream.readline(length)
                length -= len(line)
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    size = int(value)
                if not line.strip():
                    break
            if found.get("record_type") != "revisit":
                size = length
                if payloads:
                    payload, length = stream.read(length), 0
                    if len(payload) < size:
                        raise EOFError("an archive ends inside a record")
            yield (*(found.get(c) for c in HEADERS), size, payload)
        while length > 0:  # passed over in pieces
            step = len(stream.read(min(length, 1 << 20)))
            if not step:
                raise EOFError("an archive ends inside a record")
            length -= step


@dataclass
class FileGroup(InputPartition):
    """Archives that one task reads."""

    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.target_bytes = int(options.get("target_bytes", 128 << 20))
        self.payloads = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and IN filters on header columns; Spark evaluates the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value]) - {None}))
            else:
                yield f

    def partitions(self) -> list[FileGroup]:
        from pyarrow import fs

        store, path = _open_store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True)) or [store.get_file_info(path)]
        files = sorted((f.path, f.size) for f in found if f.type == fs.FileType.File and re.search(r"\.warc(\.gz)?$", f.path) and not re.search(r"/[._]", f.path[len(path) :]))
        groups, size = [[]], 0
        for name, n in files:
            if groups[-1] and size + n > self.target_bytes:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += n
        return [FileGroup(tuple(g)) for g in groups]

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        store, _ = _open_store(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as source:
                plain = source if path.endswith(".warc") else _Members(source)
                yield from read_records(io.BufferedReader(plain, 1 << 18), self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has finished, if it had rows."""

    name: str | None


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.path, self.run = options["path"], uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator[Row]) -> Written:
        store, path = _open_store(self.path)
        name, out = f"{self.run}-{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            if out is None:
                store.create_dir(f"{path}/_unfinished-{self.run}", recursive=True)
                out = store.open_output_stream(f"{path}/_unfinished-{self.run}/{name}", compression=None)
            out.write(encode_record(row))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _open_store(self.path)
        for message in messages:
            if message and message.name:
                store.move(f"{path}/_unfinished-{self.run}/{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Leaves unfinished files where readers do not look."""


class WarcDataSource(DataSource):
    """The ``warc`` format; see the module's documentation."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Add the ``warc`` format to a session, with filter pushdown into Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def record_uri(prefix: str, id_col: str) -> Column:
    """A record id that names the row it was made from."""
    return F.concat(F.lit(f"urn:{prefix}:"), F.col(id_col).cast("string"))


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Pages as archive records, with equal payloads stored once.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the least id is
    a response and the others are revisits that refer to it (repeated rows of that page are responses,
    too). Smaller payloads are always stored. Digests are hexadecimal here and base32 in the archive.
    Only digests are grouped; a payload that many pages share is never gathered.
    """
    rows = pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).alias("target_uri"), F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload")
    )
    rows = rows.withColumn("_sha1", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    firsts = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("_sha1").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    rows = rows.join(firsts.where("_n > 1").drop("_n"), "_sha1", "left")
    again = (F.col("_id") != F.col("_first")) & (F.col("payload_bytes") >= least_bytes)
    again = F.coalesce(again, F.lit(False))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return rows.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), record_uri("page", "_id").alias("record_id"), "target_uri",
        F.lit(written).alias("date"), F.col("_sha1").alias("payload_digest"), F.when(again, record_uri("page", "_first")).alias("refers_to"),
        "payload_bytes", F.when(~again, F.col("payload")).alias("payload"),
    )
