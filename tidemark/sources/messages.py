"""Broker message sources for batch and streaming reads.

On a cluster the messages come from Kafka (``subscribePattern`` picks up topics
created later; the ingest job starts at the earliest offset, the live feed at
the latest). Stored messages with the same columns, as Parquet, stand in for a
broker in tests and backfills; the file source then reads new files as they
appear. The Kafka connector jar is not bundled, so that path is configured here
but only exercised where the connector is installed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.specs import MESSAGE_SCHEMA, TOPIC_PATTERN

# Live ingest flushes when this many messages wait or this many seconds pass.
FLUSH_EVENTS = 100
FLUSH_SECONDS = 30
# File streams skip files older than this behind the newest one; a backfill may
# bring files of any age, so the limit lies a century back.
MAX_FILE_AGE = "36500d"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file as a one-file glob, since the source lists folders."""
    if _is_file(spark, path):
        head, last = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{last[:-1]}[{last[-1]}]"
    return path


@dataclass
class MessageSource:
    """Where change messages come from: ``fmt`` is 'kafka' or a file format."""

    location: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def flush_options() -> dict[str, str]:
        return {
            "minOffsetsPerTrigger": str(FLUSH_EVENTS),
            "maxTriggerDelay": f"{FLUSH_SECONDS}s",
        }

    def stream(
        self,
        spark: SparkSession,
        topics: list[str] | None = None,
        pattern: str = TOPIC_PATTERN,
        starting: str = "earliest",
        max_files_per_trigger: int | None = None,
        flush: bool = True,
    ) -> DataFrame:
        """Messages of the given topics (or all matching ``pattern``) as a stream.

        With ``flush``, a broker batch waits for 100 messages or 30 seconds."""
        if self.fmt == "kafka":
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("startingOffsets", starting)
                .options(**(self.flush_options() if flush else {}))
                .options(**self.options)
            )
            if topics:
                reader = reader.option("subscribe", ",".join(topics))
            else:
                reader = reader.option("subscribePattern", pattern)
            return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(self.fmt)
        reader = reader.option("maxFileAge", MAX_FILE_AGE).options(**self.options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        messages = reader.load(stream_path(spark, self.location))
        if topics:
            return messages.where(F.col("topic").isin(*topics))
        return messages.where(F.col("topic").rlike(pattern))

    def read(self, spark: SparkSession, pattern: str = TOPIC_PATTERN) -> DataFrame:
        """All stored messages matching the pattern, as a batch."""
        if self.fmt == "kafka":
            df = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("subscribePattern", pattern)
                .options(**self.options)
                .load()
            )
            return df.select(*MESSAGE_SCHEMA.fieldNames())
        return spark.read.format(self.fmt).load(self.location).where(F.col("topic").rlike(pattern))


def table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table read as a stream of its files."""
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))
