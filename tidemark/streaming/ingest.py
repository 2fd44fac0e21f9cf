"""Continuous ingest: change messages into the append-only raw layer.

One streaming query per raw table reads that table's topic, decodes accepted
messages and appends them to a day-partitioned Parquet folder; one more query
writes rejected messages, with their reason, to the dead-letter folder. Each
query has its own checkpoint and uses Spark's file sink, whose commit log makes
every micro-batch land exactly once: offsets are recorded only after the files
are committed, and a batch retried after a crash replaces its uncommitted
files. Like the source system, this is per table, not atomic across tables.

Nothing is deduplicated here: connector retries and exact copies are appended
as they come, and the cleaned layer resolves them by LSN. Tombstones are
skipped. Read the raw folders by path (``spark.read.parquet``) to see exactly
the committed rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import decode
from tidemark.sources.messages import MessageSource
from tidemark.sources.tables import create_raw_tables, path_exists
from tidemark.specs import (
    DAY_COLUMN,
    MESSAGE_SCHEMA,
    SHOP_TABLES,
    TOPIC_PATTERN,
    TableSpec,
    spec_for_raw,
)

DEAD_LETTERS = "dead_letters"


@dataclass
class IngestLayout:
    """Folders of one ingest deployment: raw tables, dead letters, checkpoints."""

    root: str

    def raw(self, raw_table: str) -> str:
        return f"{self.root}/raw/{raw_table}"

    def recovered(self, raw_table: str) -> str:
        """Rows of a raw table that come from dead letters. They have a folder of their
        own, as the streamed one belongs to its stream."""
        return f"{self.root}/recovered/{raw_table}"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/{DEAD_LETTERS}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def by_day(rows: DataFrame, offsets_per_file: int) -> DataFrame:
    """Bring the rows of a day together, so that a backfill writes few files per day, but
    start a new part every ``offsets_per_file`` offsets, so that a busy day has as many
    writers as its messages need."""
    return rows.repartition(DAY_COLUMN, F.floor(F.col("_offset") / offsets_per_file))


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def start_ingest(
    spark: SparkSession,
    source: MessageSource,
    layout: IngestLayout,
    specs: tuple[TableSpec, ...] = SHOP_TABLES,
    trigger: dict | None = None,
    namespace: str | None = None,
    max_files_per_trigger: int | None = None,
    offsets_per_file: int = 100_000,
) -> list[StreamingQuery]:
    """Start the per-table ingest queries and the dead-letter query.

    ``trigger`` defaults to a 30-second processing-time trigger (the flush
    interval of a live deployment); pass ``{"availableNow": True}`` to drain
    what is stored and stop. With ``namespace`` the raw tables are also
    registered in the catalog (created if absent) over the same folders. The
    rows of a day are written in parts of ``offsets_per_file`` offsets (see ``by_day``)."""
    trigger = trigger or {"processingTime": "30 seconds"}
    if namespace:
        create_raw_tables(spark, namespace, f"{layout.root}/raw", specs)
    queries = []
    for spec in specs:
        messages = source.stream(spark, topics=[spec.topic], max_files_per_trigger=max_files_per_trigger)
        rows = decode.to_raw_layout(decode.decode_messages(messages, spec), spec)
        writer = (
            by_day(rows, offsets_per_file).writeStream.format("parquet")
            .partitionBy(DAY_COLUMN)
            .option("path", layout.raw(spec.raw_table))
            .option("checkpointLocation", layout.checkpoint(spec.raw_table))
            .queryName(f"ingest_{spec.raw_table}_{abs(hash(layout.root)) % 10**8}")
        )
        queries.append(_trigger(writer, trigger).start())
    everything = source.stream(spark, pattern=TOPIC_PATTERN, max_files_per_trigger=max_files_per_trigger)
    rejected = (
        decode.classify(everything, specs)
        .where(~F.col("_status").isin(decode.ACCEPTED, decode.TOMBSTONE))
        .select(
            "key", "value", "topic", "partition", "offset", "timestamp",
            F.col("_status").alias("reason"),
        )
    )
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", layout.dead_letters)
        .option("checkpointLocation", layout.checkpoint(DEAD_LETTERS))
        .queryName(f"ingest_{DEAD_LETTERS}_{abs(hash(layout.root)) % 10**8}")
    )
    queries.append(_trigger(writer, trigger).start())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def stop_gracefully(queries: list[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Stop each query between micro-batches, so a running batch (the
    buffered messages) is committed before shutdown."""
    for q in queries:
        while q.isActive and q.status.get("isTriggerActive"):
            time.sleep(poll_seconds)
        q.stop()


def read_landed(spark: SparkSession, layout: IngestLayout, raw_table: str) -> DataFrame:
    """Committed rows of one raw table (the file sink's commit log decides), with those
    recovered from dead letters."""
    schema = spec_for_raw(raw_table).partitioned_schema()
    streamed = spark.read.schema(schema).parquet(layout.raw(raw_table))
    if not path_exists(spark, layout.recovered(raw_table)):
        return streamed
    return streamed.unionByName(spark.read.schema(schema).parquet(layout.recovered(raw_table)))


DEAD_LETTER_SCHEMA = T.StructType(
    MESSAGE_SCHEMA.fields[:5]
    + [MESSAGE_SCHEMA.fields[5], T.StructField("reason", T.StringType())]
)


def read_dead_letters(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(layout.dead_letters)


def landed_summary(spark: SparkSession, layout: IngestLayout, specs=SHOP_TABLES) -> DataFrame:
    """One row per landed raw row: raw_table, message coordinates and the
    decoded key, operation, source time, LSN and delete flag."""
    parts = []
    for spec in specs:
        df = read_landed(spark, layout, spec.raw_table)
        parts.append(
            df.select(
                F.lit(spec.raw_table).alias("raw_table"),
                F.col("_topic").alias("topic"),
                F.col("_partition").alias("partition"),
                F.col("_offset").alias("offset"),
                "id", "_op", "_source_ts", "_source_lsn", "_deleted",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
