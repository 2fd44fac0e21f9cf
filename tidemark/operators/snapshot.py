"""Seeding a change log from existing rows.

Before streaming starts, the rows a table already holds are published as
snapshot-read (``r``) change messages, in the same flat JSON form the change
connector produces, so that the ingest job lands them like any other change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.specs import TIME, TableSpec

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _epoch_ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def snapshot_as_changes(rows: DataFrame, spec: TableSpec, lsn: int, ts: dt.datetime) -> DataFrame:
    """One snapshot message per row with a non-NULL key: ``id, topic,
    partition, key, value``. Times are ISO-8601 UTC text with six fraction
    digits and Z; NULL fields are written as JSON null."""
    fields = []
    for name, kind in spec.columns:
        col = F.col(name)
        fields.append((times.iso_utc_text(col) if kind == TIME else col).alias(name))
    ms = F.lit(_epoch_ms(ts)).cast("bigint")
    fields += [
        F.lit("r").alias("__op"),
        ms.alias("__ts_ms"),
        ms.alias("__source_ts_ms"),
        F.lit(lsn).cast("bigint").alias("__source_lsn"),
        F.lit("false").alias("__deleted"),
    ]
    keyed = rows.where(F.col(spec.key).isNotNull())
    return keyed.select(
        F.col(spec.key).alias("id"),
        F.lit(spec.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.to_json(F.struct(F.col(spec.key).alias("id"))).cast("binary").alias("key"),
        F.to_json(F.struct(*fields), _KEEP_NULLS).cast("binary").alias("value"),
    )
