"""Web archives (WARC) as a Spark data source, and a job that archives pages.

``write_archives`` writes records as WARC 1.1 files, each record compressed on its own, and
``read_archives`` reads WARC files, compressed or not. The plan gives every task whole files
of about ``partition_bytes``. A task reads a record's headers first; filters on header columns
are applied there, and the payload of a record that they reject, or that the wanted columns
do not include, is skipped instead of decoded.

A file that stops inside a record or holds something else fails with its name and place.
Files and folders whose names begin with ``_`` or ``.`` are not read.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe,
                                    EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition,
                                    IsNotNull, IsNull, LessThan, LessThanOrEqual, StringContains,
                                    StringEndsWith, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from eventide.llm.shared import read_table, shared_folder, stored

# Columns that are WARC headers, and the headers.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
IDENTIFIERS = ("record_id", "refers_to")
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
BATCH_BYTES = 8 << 20

COMPARISONS = {
    EqualTo: lambda found, value: found == value,
    EqualNullSafe: lambda found, value: found == value,
    GreaterThan: lambda found, value: found > value,
    GreaterThanOrEqual: lambda found, value: found >= value,
    LessThan: lambda found, value: found < value,
    LessThanOrEqual: lambda found, value: found <= value,
    In: lambda found, value: found in value,
    StringStartsWith: str.startswith,
    StringEndsWith: str.endswith,
    StringContains: str.__contains__,
}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _accepts(condition: Filter, headers: dict[str, str | None]) -> bool:
    found = headers[condition.attribute[0]]
    if isinstance(condition, IsNull) or isinstance(condition, EqualNullSafe) and condition.value is None:
        return found is None
    if isinstance(condition, IsNotNull) or found is None:
        return found is not None
    return COMPARISONS[type(condition)](found, condition.value)


@dataclass
class ArchiveFiles(InputPartition):
    """The files of one task."""

    paths: list[str]


@dataclass
class ArchiveReader(DataSourceReader):
    path: str
    columns: list[str]
    schema: pa.Schema
    partition_bytes: int
    conditions: list[Filter] = field(default_factory=list)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            known = type(condition) in COMPARISONS or isinstance(condition, (IsNull, IsNotNull))
            if known and len(condition.attribute) == 1 and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        store, root = _store(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.Directory:
            files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file
                     and not re.search(r"(^|/)[._]", f.path[len(root):])]
        elif found.is_file:
            files = [found]
        else:
            raise FileNotFoundError(self.path)
        tasks, room = [], 0
        for file in sorted(files, key=lambda f: f.path):
            if not tasks or file.size > room:
                tasks.append(ArchiveFiles([]))
                room = self.partition_bytes
            tasks[-1].paths.append(file.path)
            room -= file.size
        return tasks or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in self._records(file, path):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _records(self, file, path: str) -> Iterator[dict]:
        packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        data = io.BufferedReader(gzip.GzipFile(fileobj=file) if packed else file, CHUNK)
        while line := data.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: no record before byte {data.tell()}")
            fields = _fields(data)
            try:
                rest = int(fields["content-length"])
            except (KeyError, ValueError):
                raise ValueError(f"{path}: no record length before byte {data.tell()}") from None
            end = data.tell() + rest
            row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
            for name in IDENTIFIERS:
                row[name] = row[name] and row[name].strip("<>")
            if all(_accepts(condition, row) for condition in self.conditions):
                yield row | self._payload(data, fields, end, path)
            # Seeking ahead in a compressed file inflates what it passes, but keeps none of it.
            data.seek(end)

    def _payload(self, data, fields: dict[str, str], end: int, path: str) -> dict:
        """The payload and its length, as far as they are wanted."""
        if not {"payload", "payload_bytes"} & set(self.columns):
            return {}
        length = None
        if fields.get("content-type", "").startswith("application/http"):
            data.readline()
            length = _fields(data).get("content-length")
        size = end - data.tell()
        if fields.get("warc-type") == "revisit":
            return {"payload_bytes": int(length) if length and length.isdigit() else None}
        if "payload" not in self.columns:
            return {"payload_bytes": size}
        payload = data.read(size)
        if len(payload) < size:
            raise ValueError(f"{path}: ends inside a record")
        return {"payload_bytes": size, "payload": payload}


def _fields(data) -> dict[str, str]:
    """Header lines up to the empty one; a line that begins with a space continues the last."""
    found, name = {}, ""
    while (line := data.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t":
            found[name] = f"{found.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote, if it had rows."""

    name: str | None


@dataclass
class ArchiveWriter(DataSourceArrowWriter):
    """Tasks write into a folder of this job; its files move up once all of them are whole."""

    path: str
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(f"{root}/{self.job}")
                    out = store.open_output_stream(f"{root}/{self.job}/{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(_record(row)) + packer.flush())
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root)
        for message in messages:
            if message and message.name:
                store.move(f"{root}/{self.job}/{message.name}", f"{root}/{message.name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the job's own folder, with what unfinished tasks left in it."""
        store, root = _store(self.path)
        if store.get_file_info(f"{root}/{self.job}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.job}")


def _record(row: dict) -> bytes:
    """One row as a WARC record that wraps an HTTP response."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    length = row["payload_bytes"] if revisit else len(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {length}\r\n\r\n").encode() + (b"" if revisit else payload)
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        if row[name] is not None:
            # Control characters and spaces would end a header or shift its value.
            value = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row[name])
            lines.append(f"{header}: <{value}>" if name in IDENTIFIERS else f"{header}: {value}")
    if revisit:
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``; option ``partition_bytes`` sizes the tasks."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        unknown = set(schema.names) - set(HEADERS) - set(kinds)
        if unknown:
            raise ValueError(f"archives have no columns {sorted(unknown)}")
        return ArchiveReader(self.options["path"], schema.names,
                             pa.schema([(n, kinds.get(n, pa.string())) for n in schema.names]),
                             int(self.options.get("partition_bytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return ArchiveWriter(self.options["path"], f"_{uuid.uuid4().hex}")


def read_archives(spark: SparkSession, path: str, columns: Sequence[str] = (), **options) -> DataFrame:
    """Records of the archives at ``path``; naming ``columns`` spares what they do not need.

    Turns on ``spark.sql.python.filterPushdown.enabled``, by which filters reach the reader.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    kinds = dict(column.split(" ") for column in SCHEMA.split(", "))
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns or kinds)
    return spark.read.format("warc").schema(schema).options(**options).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Add ``records``, which have the columns of ``SCHEMA``, to the archives in ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    kinds = [column.split(" ") for column in SCHEMA.split(", ")]
    records.select(*[F.col(name).cast(kind) for name, kind in kinds]).write.format("warc").mode(
        "append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Records for ``pages`` ``(page_id, url, html)``: equal payloads are stored once.

    Of the pages with one payload of at least ``least_bytes``, that with the smallest
    ``page_id`` is a response and the others are revisits that refer to it. A null html is
    an empty payload; rows without ``page_id`` and small payloads are responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"),
                          F.sha2(payload, 256).alias("digest"))
    keys = stored(hashed.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest"))
    # One row per repeated payload. It is stored so that the copies of one may be split in the join.
    first = stored(keys.groupBy("digest").agg(F.min("page_id").alias("first"),
                                              F.max("page_id").alias("last"))
                   .where("first < last").drop("last"))
    again = keys.join(first, "digest").where("page_id > first").distinct()
    urn = F.lit("urn:page:")
    return hashed.join(again, ["page_id", "digest"], "left").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(urn, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "target_uri",
        F.concat(urn, F.col("first").cast("string")).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.col("digest")).alias("payload_digest"), "payload_bytes",
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the table ``pages`` as archives, and list what the archives hold per page.

    Lengths and digests of responses are taken from the payloads that were read back.
    """
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(page_records(read_table(spark, tables, "pages")), folder)
    found = read_archives(spark, folder)
    here = F.col("payload").isNotNull()
    page = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return found.select(
        page("record_id").alias("page_id"),
        F.when(here, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(here, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "target_uri")
