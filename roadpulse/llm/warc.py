"""Web archives (WARC 1.1) as a Spark data source.

Writing stores each page as a ``response`` record, or as a ``revisit`` that
names the response with the same payload.  Records are gzip members whose
header states their length, so a reader unpacks a record's own headers first
and passes over payloads it does not want without unpacking them.  Each task
writes files of its own; only those named in a manifest that is written when
the job ends count, so tasks may fail and run again.

Paths may be in any store that Arrow's file systems reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_URN = "urn:page:"
_HEADER = "<4sIBBH2sHII"  # gzip header with one extra field: packed and unpacked size
_ESCAPED = "Target-URI-Escapes"  # marks an address that was escaped for its line breaks
_HEADER_FIELDS = {"record_type": "WARC-Type", "url": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as web archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_member(head: bytes, body: bytes) -> bytes:
    """One gzip member that holds ``head`` and ``body``; the headers are flushed so they can be unpacked alone."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(head) + packer.flush(zlib.Z_SYNC_FLUSH) + packer.compress(body) + packer.flush()
    whole = head + body
    size = struct.calcsize(_HEADER) + len(packed) + 8
    return struct.pack(_HEADER, b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(whole)) + packed + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


def record(page_id: int | None, url: str | None, payload: bytes, named: str, refers_to: int | None) -> bytes:
    """A response, or a revisit of page ``refers_to``, as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of capture
        "WARC-Payload-Digest": f"sha1:{named}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # Addresses are kept letter by letter; only a line break cannot stand in a header.
        broken = "\r" in url or "\n" in url
        fields["WARC-Target-URI"] = quote(url) if broken else url
        if broken:
            fields[_ESCAPED] = "percent"
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_URN}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return pack_member(head.encode(), block + b"\r\n\r\n")


@dataclass
class Written(WriterCommitMessage):
    """A finished archive and the byte positions where readers may start."""

    file: str | None
    starts: list[int]


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive for each task."""

    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        name, at, starts = f"{uuid.uuid4().hex}.warc.gz", 0, []
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    if not starts or at - starts[-1] >= self.split_bytes:
                        starts.append(at)
                    page_id, url, payload, named, refers_to = (batch[c][i].as_py() for c in ("page_id", "url", "payload", "payload_digest", "refers_to"))
                    at += out.write(record(page_id, url, payload or b"", named, refers_to))
        return Written(name, [*starts, at]) if starts else Written(None, [])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.manifest", compression=None) as out:
            out.write("".join(json.dumps([m.file, m.starts]) + "\n" for m in messages if m and m.file).encode())


@dataclass
class Piece(InputPartition):
    """A run of whole records of one archive."""

    file: str
    start: int
    end: int


def parse_fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC header."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


class WarcReader(DataSourceReader):
    """Reads archives piece by piece; conditions on header fields are checked before a payload is unpacked."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else set()
            if name in _HEADER_FIELDS and None not in values:
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Piece]:
        store, folder = fs.FileSystem.from_uri(self.path)
        pieces = []
        for info in store.get_file_info(fs.FileSelector(folder)):
            if info.path.endswith(".manifest"):
                with store.open_input_stream(info.path, compression=None) as f:
                    for line in f.read().decode().splitlines():
                        file, starts = json.loads(line)
                        pieces += [Piece(file, a, b) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        return pieces or [Piece("", 0, 0)]

    def read(self, piece: Piece) -> Iterator[tuple]:
        if piece.start == piece.end:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(f"{folder}/{piece.file}") as f:
            f.seek(piece.start)
            while f.tell() < piece.end:
                size = struct.unpack(_HEADER, header := f.read(struct.calcsize(_HEADER)))[7]
                row = self.unpack(f.read(size - len(header)))
                if row is not None:
                    yield row

    def unpack(self, packed: bytes) -> tuple | None:
        """The row of a record, or None if a header field is not one asked for."""
        unpacker, head = zlib.decompressobj(-15), b""
        while (cut := head.find(b"\r\n\r\n")) < 0:
            head += unpacker.decompress(unpacker.unconsumed_tail or packed, 1024)
        fields = parse_fields(head[:cut])
        number = lambda key: int(m[1]) if (m := re.search(r"(\d+|-\d+)>$", fields.get(key, ""))) else None
        row = {
            "page_id": number("WARC-Record-ID"),
            "url": unquote(fields["WARC-Target-URI"]) if _ESCAPED in fields else fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        }
        if any(row[name] not in values for name, values in self.wanted.items()):
            return None
        if "payload" in self.columns or "payload_bytes" in self.columns:
            rest = head[cut + 4 :]
            if "payload" in self.columns:
                rest += unpacker.decompress(unpacker.unconsumed_tail)
            # The page's own header states how long the payload is, which then stays packed.
            while b"\r\n\r\n" not in rest:
                rest += unpacker.decompress(unpacker.unconsumed_tail, 1024)
            http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
            row["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
            if "payload" in self.columns and row["record_type"] == "response":
                row["payload"] = body
                if digest(body) != row["payload_digest"]:
                    raise ValueError(f"the payload of page {row['page_id']} does not match its digest")
        return tuple(row.get(c) for c in self.columns)


class WarcSource(DataSource):
    """``spark.read.format("warc")``; options: ``path``, ``split_bytes`` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("split_bytes", 64 << 20)))


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every row; NULL html is an empty payload.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id`` is stored
    and the others refer to it.  Rows that share that id are all stored, as are equal pages if none has an id.  An empty
    table makes an archive without records.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Only pages with copies need the join, and adaptive execution splits the rows of a page with very many.
    copied = hashed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    linked = hashed.join(copied, "sha1", "left")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored"))
    linked.select("page_id", "url", "payload", base32("sha1").alias("payload_digest"), refers_to.alias("refers_to")).write.format("warc").mode("append").option("path", path).save()


def base32(column: str):
    """Base32 text of a column of 40 hexadecimal digits."""
    digits = [F.conv(F.substring(column, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(*[F.substr(letters, F.shiftright(d, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for d in digits for s in (15, 10, 5, 0)])


def read_pages(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Archived records; name the ``columns`` to leave payloads packed that are not needed."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").option("path", path)
    if columns:
        types = dict(part.split() for part in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {types[c]}" for c in columns))
    return reader.load()
