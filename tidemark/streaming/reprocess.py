"""Landing dead letters after all.

The ingest sets messages aside that its decoder rejects. A later, more lenient decoder
reads most of them. Each message lands once, named by its topic, partition and offset:
a run leaves out what earlier runs landed, whether they finished or broke off half-way
through moving their files into place. The dead letters themselves are never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import decode
from tidemark.sources.tables import append_raw, path_exists
from tidemark.specs import SHOP_TABLES, TableSpec
from tidemark.streaming.ingest import IngestLayout, read_dead_letters

MESSAGE = ["_topic", "_partition", "_offset"]


def read_recovered(spark: SparkSession, layout: IngestLayout, spec: TableSpec) -> DataFrame:
    """Rows of one raw table that were landed from dead letters; none before the first run."""
    path = layout.recovered(spec.raw_table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.partitioned_schema())
    return spark.read.schema(spec.partitioned_schema()).parquet(path)


def land_dead_letters(
    spark: SparkSession,
    layout: IngestLayout,
    specs: tuple[TableSpec, ...] = SHOP_TABLES,
    now: dt.datetime | None = None,
) -> None:
    """Decode all dead letters again and append those now readable to their raw tables.
    One run at a time."""
    letters = read_dead_letters(spark, layout)
    for spec in specs:
        rows = decode.to_raw_layout(decode.decode_leniently(letters, spec, now), spec)
        landed = read_recovered(spark, layout, spec).select(MESSAGE)
        append_raw(rows.dropDuplicates(MESSAGE).join(landed, MESSAGE, "left_anti").select(
            spec.partitioned_schema().fieldNames()), layout.recovered(spec.raw_table))


def open_letters(
    spark: SparkSession, layout: IngestLayout, specs: tuple[TableSpec, ...] = SHOP_TABLES
) -> DataFrame:
    """Dead letters that no run could land, with their reason."""
    found = read_dead_letters(spark, layout)
    for spec in specs:
        landed = read_recovered(spark, layout, spec)
        landed = landed.select(*[F.col(c).alias(c.removeprefix("_")) for c in MESSAGE])
        found = found.join(landed, landed.columns, "left_anti")
    return found


def recovered_rows(
    spark: SparkSession, layout: IngestLayout, specs: tuple[TableSpec, ...] = SHOP_TABLES
) -> DataFrame:
    """A row per landed dead letter: its raw table, message, and main columns, NULL where
    the table lacks one."""
    parts = []
    for spec in specs:
        rows = read_recovered(spark, layout, spec)
        known = {"created_at": "timestamp_ntz", "total_cents": "bigint"}
        own = [F.col(c) if c in spec.column_names else F.lit(None).cast(t).alias(c) for c, t in known.items()]
        parts.append(rows.select(
            F.lit(spec.raw_table).alias("raw_table"), F.col("_topic").alias("topic"),
            F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
            "id", *own, "_op", "_source_lsn", "_deleted",
        ))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
