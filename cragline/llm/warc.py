"""Web archives (WARC) as a Spark data source, and archives without repeats.

``spark.read.format("warc")`` plans one partition per file. Of each record it
parses the headers first and tests them against the filters that Spark pushes
down on the header columns; the payload of a record that fails, or of every
record if the requested schema has no ``payload``, is never decoded. In
``.warc.gz`` files every record is a gzip member of its own; where its header
carries the skip lengths (extra field ``sl``) the reader jumps over the rest.

Writing gives one ``.warc.gz`` file per task. A file counts only once the
whole job has committed and the folder's list names it, so repeated and
failed tasks leave nothing that would be read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from cragline.session import scratch_path

#: Columns taken from record headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
LIST = "_records.txt"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16
_NO_TIME = "1970-01-01T00:00:00Z"


def _member(record: bytes) -> bytes:
    """A gzip member that says how long it is, so that readers can skip it."""
    pack = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = pack.compress(record) + pack.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra))
    return head + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(values: dict) -> bytes:
    """One record; a response holds its payload behind the HTTP headers."""
    payload = values["payload"] if values["record_type"] == "response" else b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    lines = ["WARC/1.1", f"WARC-Date: {_NO_TIME}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    lines += [f"{HEADERS[c]}: {' '.join(values[c].split())}" for c in HEADERS if values[c] is not None]
    if values["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Plain:
    """A record of an uncompressed archive, read piece by piece."""

    def __init__(self, file, at: int):
        self.file, self.at = file, at
        file.seek(at)

    def more(self) -> bytes:
        return self.file.read(_CHUNK)

    def end(self, length: int) -> int:
        """Where the next record begins, after one of ``length`` bytes."""
        return self.at + length


class _Packed:
    """A record of a compressed archive, decoded piece by piece."""

    def __init__(self, file, at: int):
        self.file, self.at, self.decoder = file, at, zlib.decompressobj(31)
        file.seek(at)
        self.raw = file.read(_CHUNK)
        self.read = len(self.raw)
        says = self.raw[3:4] == b"\x04" and self.raw[12:14] == b"sl"
        self.skip = struct.unpack("<I", self.raw[16:20])[0] if says else 0

    def more(self) -> bytes:
        while not self.decoder.eof:
            data = self.decoder.unconsumed_tail or self.raw
            self.raw = b""
            if not data:
                data = self.file.read(_CHUNK)
                self.read += len(data)
                if not data:
                    break
            if out := self.decoder.decompress(data, _CHUNK):
                return out
        return b""

    def end(self, length: int) -> int:
        if self.skip:
            return self.at + self.skip
        while self.more():
            pass
        return self.at + self.read - len(self.decoder.unused_data)


def read_records(file, size: int, packed: bool, wanted, with_payload: bool) -> Iterator[dict]:
    """The records of one archive whose headers ``wanted`` accepts."""
    at = 0
    while at < size:
        record = (_Packed if packed else _Plain)(file, at)
        data = record.more()
        while b"\r\n\r\n" not in data and (piece := record.more()):
            data += piece
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        given = {name.strip().lower(): value.strip() for name, _, value in fields}
        length = int(given["content-length"])
        values = {c: given.get(name.lower()) for c, name in HEADERS.items()}
        if wanted(values):
            if with_payload:
                parts, have = [rest], len(rest)
                while have < length and (piece := record.more()):
                    parts.append(piece)
                    have += len(piece)
                block = b"".join(parts)[:length]
                if given.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                values["payload"] = block
            yield values
        at = record.end(len(head) + 4 + length + 4)


@dataclass
class _File(InputPartition):
    path: str
    size: int


@dataclass
class _Written(WriterCommitMessage):
    names: list


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_File]:
        store, path = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.path.endswith((".warc", ".warc.gz"))]
        listed = f"{path}/{LIST}"
        if store.get_file_info(listed).type == fs.FileType.File:
            names = set(store.open_input_stream(listed).read().decode().split("\n"))
            files = [f for f in files if f.base_name in names]
        return [_File(f.path, f.size) for f in files]

    def _wanted(self, values: dict) -> bool:
        for f in self.filters:
            value = values[f.attribute[0]]
            if value is None or not (
                value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In) else value.startswith(f.value)
            ):
                return False
        return True

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        kinds = pa.schema([(c, pa.binary() if c == "payload" else pa.string()) for c in self.columns])
        rows, held = [], 0
        with store.open_input_file(partition.path) as file:
            for values in read_records(file, partition.size, partition.path.endswith(".gz"), self._wanted, "payload" in self.columns):
                rows.append(values)
                held += len(values.get("payload") or b"") + 500
                if held > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, path = fs.FileSystem.from_uri(self.path)
        first = next((b for b in iterator if b.num_rows), None)
        if first is None:
            return _Written([])
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in chain([first], iterator):
                columns = [batch.column(c) for c in (*HEADERS, "payload")]
                for row in zip(*columns, strict=True):
                    out.write(_member(_record(dict(zip((*HEADERS, "payload"), (x.as_py() for x in row), strict=True)))))
        return _Written([name])

    def commit(self, messages: list[_Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{LIST}") as out:
            out.write("\n".join(n for m in messages if m for n in m.names).encode())


class WarcDataSource(DataSource):
    """``path`` names a folder of ``.warc`` and ``.warc.gz`` files, or one to
    write. The schema may be any choice of the columns in SCHEMA. Spark keeps
    pushed filters with the loaded source, so ``load`` again for a query with
    other filters rather than reuse one DataFrame."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; choose a new folder and mode append")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def base32_sha1(payload: Column) -> Column:
    """The digest form of web archives: each 40 bits become eight letters."""
    hexadecimal = F.sha1(payload)
    eights = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Archive one record per row. Of rows with equal payloads of at least
    ``least_bytes``, that with the smallest key holds the payload and the
    others refer to it. Null payloads count as empty; rows that repeat the
    smallest key all hold it."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    same = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    repeated = same.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("d"), "first")
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    records = rows.join(repeated, F.col("digest") == F.col("d"), "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        urn(F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        "target_uri",
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, urn(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("string").alias("payload_length"),
        "payload",
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Per record ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``; what a response holds is measured, what
    a revisit leaves out is taken from its headers. ``id_type`` is the type of
    the page ids. An archive of no pages gives no rows."""
    register_warc(spark)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).try_cast(id_type)
    held = F.col("record_type") == "response"
    return spark.read.format("warc").load(path).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(held, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(held, base32_sha1(F.col("payload"))).otherwise(F.substring("payload_digest", 6, 32)).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back."""
    path = scratch_path(spark, "archive")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archive(pages, path)
    return read_archive(spark, path, pages.schema["page_id"].dataType.simpleString())
