"""Web archives (WARC) as a Spark data source.

Writing makes one compressed member per record, so any record can be read alone, and
notes in its header how long it is. A task writes files of its own; what counts is the
list of files that the job commits at its end, so lost and repeated tasks leave no trace.

Reading plans whole files into partitions. Of each record the headers are parsed first;
filters on them are pushed down to that point, and the payload of a record that fails
one, or of a read without the column ``payload``, is stepped over undecoded.

``records_of`` turns a table of payloads into records that store equal payloads once:
the others point to it ("revisit").
"""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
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

from tidemark.llm.common import store
from tidemark.operators.lookup import lookup

SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])
# Header fields behind the text columns.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
IN_BRACKETS = ("record_id", "refers_to")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMMITTED = "_committed-"
BATCH_BYTES = 1 << 24
FILE_BYTES = 1 << 27

# Digits of numbers in base 32 as Spark writes them, and in the alphabet of digests.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, 32 digits."""
    parts = [
        F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*parts), SPARK_DIGITS, BASE32_DIGITS)


def records_of(
    rows: DataFrame, id_col: str, payload: Column, uri: Column, urn: str, least_bytes: int = 0
) -> DataFrame:
    """A record per row, with the columns of ``SCHEMA``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it. Shorter payloads are always
    stored. Null payloads are empty. Rows that repeat the largest id, and rows without
    id, are stored as they are. Record ids are ``urn`` and the row's id.
    """
    body = F.coalesce(payload, F.lit("").cast("binary"))
    full = rows.select(F.col(id_col).alias("id"), uri.alias("target_uri"), body.alias("payload"))
    full = full.withColumn("payload_digest", sha1_base32(F.col("payload")))
    full = full.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Addresses and digests only: payloads are never shuffled to compare them.
    slim = store(full.drop("payload"), "payload-digests")
    kept = slim.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")
    )
    kept = store(kept.where("n > 1").select(F.col("payload_digest").alias("digest"), "kept"), "repeated-payloads")
    again = store(lookup(slim, "payload_digest", kept, "digest").where("id < kept"), "revisits")
    same = ["id", "payload_digest"]
    first = full.join(again.select(same).distinct(), same, "left_anti")

    def named(key: str) -> Column:
        return F.concat(F.lit(urn), F.col(key).cast("string"))

    shared = [named("id").alias("record_id"), "target_uri", "payload_digest", "payload_bytes"]
    none = F.lit(None)
    stored = first.select(
        *shared, F.lit("response").alias("record_type"), none.cast("string").alias("refers_to"), "payload"
    )
    pointers = again.select(
        *shared, F.lit("revisit").alias("record_type"), named("kept").alias("refers_to"),
        none.cast("binary").alias("payload"),
    )
    return stored.unionByName(pointers).select(SCHEMA.fieldNames())


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as path or address."""
    path = re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path).rstrip("/"))


# ---------------------------------------------------------------- records as bytes


def _header_text(value: str) -> str:
    """A value that fits on a header line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: quote(m.group()), value)


def record_bytes(row: dict, date: str) -> bytes:
    """One record, uncompressed. A revisit has the payload's headers but not the payload."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + payload
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    for column, field in FIELDS.items():
        if (value := row[column]) is not None:
            value = f"<{value}>" if column in IN_BRACKETS else value
            value = f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{field}: {_header_text(value)}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 6) -> bytes:
    """A gzip member whose header states its own length and that of ``data`` ("sl")."""
    squeeze = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    size = 24 + len(body) + 8
    if max(size, len(data)) >= 1 << 32:  # lengths don't fit: an ordinary member
        squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
        return squeeze.compress(data) + squeeze.flush()
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data))
    return start + body + struct.pack("<II", zlib.crc32(data), len(data))


class Plain:
    """The uncompressed record at a file's position, read as far as asked for."""

    def __init__(self, file: io.BufferedIOBase):
        self.file, self.start, self.data, self.taken = file, file.tell(), bytearray(), 0

    def _more(self, size: int) -> None:
        self.data += self._chunk(size)

    def _chunk(self, size: int) -> bytes:
        if not (chunk := self.file.read(size)):
            raise EOFError("the archive ends inside a record")
        return chunk

    def head(self, most: int | None = None) -> bytes:
        """Header lines and the empty line behind them; nothing if the first ``most``
        bytes hold no empty line."""
        while (end := self.data.find(b"\r\n\r\n")) < 0 and (most is None or len(self.data) < most):
            self._more(1024)
        return self.read(end + 4 if end >= 0 and (most is None or end + 4 <= most) else 0)

    def read(self, size: int) -> bytes:
        while len(self.data) < size:
            self._more(1 << 16)
        found = bytes(self.data[:size])
        del self.data[:size]
        self.taken += size
        return found

    def leave(self, unread: int) -> None:
        """Go to the next record, behind ``unread`` bytes and two line ends."""
        self.file.seek(self.start + self.taken + unread + 4)


class Member(Plain):
    """The gzip member at a file's position, decompressed as far as it is read."""

    def __init__(self, file: io.BufferedIOBase):
        super().__init__(file)
        self.inflate = zlib.decompressobj(31)
        head = file.read(24)
        self.size = struct.unpack("<I", head[16:20])[0] if head[3:4] == b"\x04" and head[12:14] == b"sl" else None
        self.data += self.inflate.decompress(head)

    def _more(self, size: int) -> None:
        self.data += self.inflate.decompress(self._chunk(size))

    def leave(self, unread: int) -> None:
        """Go to the next member, without decompressing if this one's length is stated."""
        if self.size:
            self.file.seek(self.start + self.size)
            return
        while not self.inflate.eof:
            self._more(1 << 16)
            self.data.clear()
        self.file.seek(self.file.tell() - len(self.inflate.unused_data))


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(
    file: io.BufferedIOBase, wanted: Callable[[dict], bool] = lambda row: True, with_payload: bool = True
) -> Iterator[dict]:
    """The records of an archive, compressed or not, whose headers are ``wanted``."""
    # Only one byte: that much may be left in the buffer. No plain record starts like gzip.
    while (mark := file.peek(1)[:1]):
        record = Member(file) if mark == b"\x1f" else Plain(file)
        fields = _headers(record.head())
        left = int(fields.get("content-length", 0))
        row: dict = {column: fields.get(field.lower()) for column, field in FIELDS.items()}
        for column in IN_BRACKETS:
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            size = left
            if fields.get("content-type", "").startswith("application/http") and left:
                http = record.head(left)
                left -= len(http)
                stated = _headers(http).get("content-length", "")
                size = int(stated) if stated.isdigit() else left
            row["payload_bytes"] = size
            row["payload"] = None
            if with_payload and row["record_type"] != "revisit":
                row["payload"] = record.read(left)
                left = 0
            yield row
        record.leave(left)


# ---------------------------------------------------------------- data source


@dataclass
class Committed(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes records into new files of about ``file_bytes`` each."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Committed:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        names, out = [], None
        try:
            for batch in iterator:
                for part in range(0, batch.num_rows, 64):
                    for row in batch.slice(part, 64).to_pylist():
                        if out is None:
                            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                            out = system.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                        out.write(gzip_member(record_bytes(row, self.date)))
                        if out.tell() >= self.file_bytes:
                            out.close()
                            out = None
        finally:
            if out is not None:
                out.close()
        return Committed(names)

    def commit(self, messages: list[Committed | None]) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        names = sorted(name for message in messages if message for name in message.files)
        with system.open_output_stream(f"{folder}/{COMMITTED}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[Committed | None]) -> None:
        system, folder = open_folder(self.path)
        for message in messages:
            for name in message.files if message else []:
                system.delete_file(f"{folder}/{name}")


@dataclass
class Files(InputPartition):
    names: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType, partition_bytes: int):
        self.path, self.columns, self.partition_bytes = path, schema.fieldNames(), partition_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the filters on header fields; Spark evaluates the others."""
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts", IsNotNull: "filled"}
        for test in filters:
            column = getattr(test, "attribute", ("",))
            if type(test) in kinds and len(column) == 1 and column[0] in FIELDS:
                self.tests.append((column[0], kinds[type(test)], getattr(test, "value", None)))
            else:
                yield test

    def wanted(self, row: dict) -> bool:
        for column, kind, value in self.tests:
            own = row[column]
            if own is None:
                return False
            if kind == "is" and own != value or kind == "in" and own not in value:
                return False
            if kind == "starts" and not own.startswith(value):
                return False
        return True

    def partitions(self) -> list[Files]:
        """Files in turns of about ``partition_bytes``. A folder written by this source
        counts as far as it was committed, any other with all its archives."""
        system, folder = open_folder(self.path)
        found = {f.base_name: f.size for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file}
        lists = [name for name in found if name.startswith(COMMITTED)]
        names = [name for name in found if name.endswith((".warc", ".warc.gz"))]
        if lists:
            names = []
            for name in lists:
                with system.open_input_stream(f"{folder}/{name}") as file:
                    names += json.loads(file.read())
        planned, turn, size = [], [], 0
        for name in sorted(names):
            if turn and size + found[name] > self.partition_bytes:
                planned.append(Files(tuple(turn)))
                turn, size = [], 0
            turn.append(name)
            size += found[name]
        return [*planned, Files(tuple(turn))]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(self.path)
        types = {f.name: pa.int64() if isinstance(f.dataType, T.LongType) else
                 pa.binary() if isinstance(f.dataType, T.BinaryType) else pa.string() for f in SCHEMA}
        schema = pa.schema([(name, types[name]) for name in self.columns])
        rows, size = [], 0
        for name in partition.names:
            with io.BufferedReader(system.open_input_file(f"{folder}/{name}"), 1 << 16) as file:
                for row in read_records(file, self.wanted, "payload" in self.columns):
                    rows.append({column: row[column] for column in self.columns})
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc")``.

    A read may give a schema with some of the columns. Options: ``partitionBytes`` of
    archives per read task and ``fileBytes`` per written file. Writes add to a folder;
    they never replace one.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partitionBytes", FILE_BYTES)))

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are added to a folder; choose a new folder instead of overwriting")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_archives(records: DataFrame, path: str) -> None:
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of a folder of archives; without the column ``payload``, payloads are
    not decoded."""
    register(spark)
    fields = [f for f in SCHEMA if columns is None or f.name in columns]
    return spark.read.format("warc").schema(T.StructType(fields)).load(path)
