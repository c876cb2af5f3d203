"""Web archives (WARC 1.1) as a Spark data source, and archives of web pages.

Reading plans one partition for each run of files of a bounded size. Filters on
record headers are pushed down: the reader parses a record's headers first and
passes over the payload when a filter fails or when the payload is not wanted.
Files ending in ``.gz`` are read as well.

Writing gives each task a file of its own. The names of the finished files are
written last, in one list, and readers only open files on a list, so what a
failed or repeated task leaves is never read. A folder without any list, from
another tool, is read whole.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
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
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kestrel.llm.tables import column
from kestrel.runtime import broadcast_if_small, read_table, run_dir, stored

# Column names and the record headers that they hold.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "record_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
PARTITION_BYTES = 32 << 20
_BATCH_BYTES = 8 << 20
_FILE_LIST = "_files-"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Revisits point at earlier records for payloads of at least this many bytes.
MIN_REVISIT_BYTES = 1000


def _header_text(value: str) -> str:
    """A value without characters that would end its header line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.warc"
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                headers = {h: batch.column(c).to_pylist() for c, h in HEADERS.items() if c in batch.schema.names}
                for i, payload in enumerate(batch.column("payload")):
                    lines = {h: values[i] for h, values in headers.items() if values[i] is not None}
                    lines.setdefault("WARC-Date", now)
                    block = b"" if not payload.is_valid else _HTTP + payload.as_buffer().to_pybytes()
                    if lines["WARC-Type"] == "revisit":
                        lines["WARC-Profile"] = _SAME_PAYLOAD
                        block = _HTTP
                    lines |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
                    head = "".join(f"{h}: {_header_text(v)}\r\n" for h, v in lines.items())
                    out.write(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{_FILE_LIST}{uuid.uuid4().hex}") as out:
            out.write("".join(f"{m.name}\n" for m in messages if m).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                store.delete_file(f"{folder}/{message.name}")


@dataclass
class _Written(WriterCommitMessage):
    name: str


@dataclass
class _Files(InputPartition):
    names: list[str]


def _passes(headers: dict[str, str], filters: list[Filter]) -> bool:
    for f in filters:
        value = headers.get(HEADERS[f.attribute[0]].lower())
        if value is None:
            return False
        if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
            return False
        if isinstance(f, StringStartsWith) and not value.startswith(f.value):
            return False
    return True


def _skip(stream, length: int) -> None:
    if isinstance(stream, gzip.GzipFile):
        while length:
            length -= len(stream.read(min(length, 1 << 20))) or length
    else:
        stream.seek(length, 1)


def records(stream, filters: list[Filter], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The lower-cased headers and the payload of each record that passes; others are passed over undecoded."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers, last = {}, ""
        while (line := stream.readline()).strip():
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if text[0] in " \t" and last:
                headers[last] += " " + text.strip()
            else:
                last, _, value = text.partition(":")
                last = last.strip().lower()
                headers[last] = value.strip()
        length = int(headers.get("content-length", 0))
        if not _passes(headers, filters):
            _skip(stream, length)
        elif not with_payload:
            _skip(stream, length)
            yield headers, None
        else:
            block = stream.read(length)
            if headers.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            yield headers, block


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.filters = path, []
        self.schema = to_arrow_schema(schema)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file]
        lists = [f.path for f in files if f.base_name.startswith(_FILE_LIST)]
        listed = {name for p in lists for name in store.open_input_stream(p).read().decode().split()}
        parts, size = [], 0
        for f in sorted(files, key=lambda f: f.base_name):
            if f.base_name in listed or not lists and f.base_name.endswith((".warc", ".warc.gz")):
                if not parts or size + f.size > PARTITION_BYTES:
                    parts.append(_Files([]))
                    size = 0
                parts[-1].names.append(f.base_name)
                size += f.size
        return parts or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(self.path)
        names = self.schema.names
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(f"{folder}/{name}") as file:
                stream = gzip.open(file) if name.endswith(".gz") else io.BufferedReader(file, 1 << 18)
                for headers, payload in records(stream, self.filters, "payload" in names):
                    rows.append([payload if c == "payload" else headers.get(HEADERS[c].lower()) for c in names])
                    size += len(payload or b"") + 500
                    if size >= _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), self.schema.types)], schema=self.schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; leave ``payload`` out of the schema to read headers alone."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never overwritten")
        return _Writer(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let it push filters down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to WARC files in folder ``path``.

    The payload is the HTML in UTF-8, empty for null. Of pages with an equal
    payload of at least 1000 bytes, the one with the largest page_id holds it
    and the others are revisits that refer to it. Rows that repeat a page_id
    are written one by one. A row without a page_id has no address for
    others to refer to, so it is left out.
    """
    page = pages.select(
        column(pages, "page_id").cast("string").alias("page_id"), column(pages, "page_id").alias("number"),
        column(pages, "url").cast("string").alias("target_uri"),
        F.coalesce(column(pages, "html"), F.lit("")).cast("binary").alias("payload"),
    ).where("page_id is not null")
    page = page.withColumn("digest", F.sha1("payload"))
    holders = (
        page.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("number").alias("holder"), F.min("number").alias("other")).where("other < holder").select("digest", "holder")
    )
    revisit = F.col("number") < F.col("holder")
    address = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    (
        page.join(broadcast_if_small(stored(holders, "payload-holders")), "digest", "left")
        .select(
            address(F.col("number")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            "target_uri", F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
            F.when(revisit, address(F.col("holder"))).alias("refers_to"), F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
        )
        .write.format("warc").mode("append").save(path)
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page of an archive: page_id, size and digest of its full payload, record_type and the page it refers to."""
    register_warc(spark)
    archive = spark.read.format("warc").load(path)
    number = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).cast("bigint")
    responses = stored(
        archive.where("record_type = 'response'").select(
            number("record_id").alias("page_id"), F.length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
        ),
        "responses",
    )
    headers = spark.read.format("warc").schema(SCHEMA.replace(", payload binary", "")).load(path)
    revisits = headers.where("record_type = 'revisit'").select(number("record_id").alias("page_id"), number("refers_to").alias("refers_to"))
    held = responses.dropDuplicates(["page_id"]).withColumnRenamed("page_id", "refers_to")
    none = F.lit(None).cast("bigint")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        responses.withColumns({"record_type": F.lit("response"), "refers_to": none}).select(*columns)
        .union(revisits.join(held, "refers_to").withColumn("record_type", F.lit("revisit")).select(*columns))
    )


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data set, then read the archives back."""
    register_warc(spark)
    path = run_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return archived_pages(spark, path)
