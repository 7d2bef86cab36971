"""WARC archives as a Spark data source, and web pages archived with de-duplicated payloads.

After :func:`register_warc`, ``spark.read.format("warc").load(folder)`` plans one partition per archive
file and reads headers first.  Filters on ``record_type`` and other header
columns are applied to the headers; a record that they turn down, and every
payload when the option ``payload`` is ``false``, is skipped without being
inflated.  For that, each record is a gzip member of its own whose extra field
says how long it is; archives by other tools, which lack that field, are read
too, at the price of inflating everything.

``df.write.format("warc").save(folder)`` writes one archive per task.  The
folder is any URI that PyArrow's file systems open (shared mount, HDFS, S3).
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from txnrisk.llm.common import read_table
from txnrisk.sources.sinks import new_version_path

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Header that holds each column.  WARC-Payload-Length is an extension: a revisit has no payload to measure.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time
#: Shortest payload for which a repeat is stored as a reference.
MIN_REVISIT_BYTES = 100

_GZIP = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"  # with an extra field
_EXTRA = struct.Struct("<H2sHI")  # its length, then one field "SL": the length of the whole member


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if ":/" in uri else (pafs.LocalFileSystem(), uri)


def write_record(out, headers: dict[str, str | None], block: bytes) -> None:
    """One record as a gzip member that says how long it is."""
    lines = ["WARC/1.1", *(f"{k}: {_one_line(v)}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(raw) + deflate.flush()
    size = len(_GZIP) + _EXTRA.size + len(body) + 8
    out.write(_GZIP + _EXTRA.pack(8, b"SL", 4, size) + body + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF))


def _one_line(value: str) -> str:
    """Header values hold no line breaks."""
    return " ".join(str(value).splitlines())


def read_records(source, wanted, payloads: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of the records whose headers ``wanted`` accepts.

    Only as much of a record is inflated as its headers need, and the rest only if it is wanted.
    """
    source = io.BufferedReader(source, 1 << 20)
    head = len(_GZIP) + _EXTRA.size
    if source.peek(head)[12:14] == b"SL":
        while start := source.read(head):
            size = _EXTRA.unpack(start[len(_GZIP) :])[3]
            yield from _read_member(start + source.read(size - head), wanted, payloads)
        return
    with gzip.GzipFile(fileobj=source) as records:  # written by another tool
        while line := records.readline():
            if line.strip():
                headers = _parse_headers(line + b"".join(iter(records.readline, b"\r\n")))
                block = records.read(int(headers.get("Content-Length", 0)))
                if wanted(headers):
                    yield headers, _payload(headers, block) if payloads else None


def _read_member(member: bytes, wanted, payloads: bool):
    inflate = zlib.decompressobj(31)
    head = inflate.decompress(member, 2048)
    while (end := head.find(b"\r\n\r\n")) < 0 and not inflate.eof:
        head += inflate.decompress(inflate.unconsumed_tail, 8192)
    headers = _parse_headers(head[:end])
    if not wanted(headers):
        return
    if not payloads:
        yield headers, None
        return
    block = head[end + 4 :] + inflate.decompress(inflate.unconsumed_tail) + inflate.flush()
    yield headers, _payload(headers, block[: int(headers["Content-Length"])])


def _parse_headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)


def _payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """What follows the HTTP headers; a revisit holds none."""
    if headers.get("WARC-Type") == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith("application/http") else block


@dataclass
class ArchiveFile(InputPartition):
    path: str

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]
        self.payloads = options.get("payload", "true").lower() != "false"
        self.tests: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]):
        """Take equality and IN tests on header columns; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS and name != "payload_bytes":
                self.tests.append((HEADERS[name], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, path = _filesystem(self.uri)
        found = files.get_file_info(pafs.FileSelector(path, recursive=True))
        # Largest first, so that no large archive starts last.
        found = sorted((f for f in found if f.path.endswith(".warc.gz")), key=lambda f: (-f.size, f.path))
        return [ArchiveFile(f.path) for f in found]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        files, _ = _filesystem(self.uri)
        tests = self.tests
        with files.open_input_stream(partition.path, compression=None) as source:
            for headers, payload in read_records(source, lambda h: all(h.get(k) in v for k, v in tests), self.payloads):
                size = headers.get("WARC-Payload-Length")
                text = [headers.get(HEADERS[c]) for c in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
                yield (*text, int(size) if size else None, payload)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, path = _filesystem(self.uri)
        files.create_dir(path, recursive=True)
        name = f"{path.rstrip('/')}/part-{uuid.uuid4().hex}"
        # The archive gets its final name at the commit, so an attempt that failed leaves none that is read.
        with files.open_output_stream(f"{name}.tmp", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    headers = {h: None if row[c] is None else str(row[c]) for c, h in HEADERS.items()}
                    revisit = row["record_type"] == "revisit"
                    headers |= {"WARC-Date": DATE, "Content-Type": "application/http;msgtype=response", "WARC-Profile": IDENTICAL if revisit else None}
                    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                    write_record(out, headers, http if revisit else http + (row["payload"] or b""))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = _filesystem(self.uri)
        for m in messages:
            if m:
                files.move(f"{m.path}.tmp", f"{m.path}.warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = _filesystem(self.uri)
        for m in messages:
            if m:
                files.delete_file(f"{m.path}.tmp")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session, with its filters pushed down to the headers."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A WARC record per page (page_id, url, html), with repeated payloads as revisits.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id holds the payload and the others refer to it.  Null html
    counts as an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    # Only payloads that occur twice take part in the join.
    repeated = (
        rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("_last"))
        .where("_last > first_id")
        .drop("_last")
    )
    joined = rows.join(repeated, "payload_digest", "left")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    return joined.select(
        _record_id("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, _record_id("first_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _record_id(column: str):
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and read the archives back: one row per page.

    A response's length and digest are those of the payload read back.
    """
    register_warc(spark)
    folder = new_version_path(spark, "warc")
    page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    here = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(here, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(here, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
