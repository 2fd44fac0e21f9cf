"""The change feed: broker messages as events for a live activity view.

An event's *position* is ``(received_ms, topic, partition, offset)``, compared
in that order. It replaces an in-process counter: it comes from stored data, so
cursors and counters survive restarts, and it orders events the same way on
every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators.decode import parse_object

POSITION = ("received_ms", "topic", "partition", "offset")

# Operation codes and the labels the feed shows for them.
OP_LABELS = {"c": "INSERT", "r": "SNAPSHOT", "u": "UPDATE", "d": "DELETE"}


def event_feed(messages: DataFrame, received: Column | None = None) -> DataFrame:
    """One event per message whose value is a JSON object, on any topic.

    ``received`` is the receipt time in epoch milliseconds; by default the
    broker timestamp of the message (for stored data). ``data`` holds the
    row's own fields (names not starting with ``__``) as JSON text."""
    received_ms = F.unix_millis("timestamp") if received is None else received
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        received_ms.alias("received_ms"),
        F.inline(F.array(F.struct(parse_object(F.col("value")).alias("_v")))),
    ).where(F.col("_v").isNotNull())
    fields = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    plain = F.map_filter(fields, lambda k, _: ~k.startswith("__"))
    source_ts_ms = F.try_variant_get(F.col("_v"), "$.__source_ts_ms", "bigint")
    return parsed.select(
        F.substring_index("topic", ".", -1).alias("table"),
        F.try_variant_get(F.col("_v"), "$.__op", "string").alias("op"),
        "topic",
        "partition",
        "offset",
        source_ts_ms.alias("source_ts_ms"),
        "received_ms",
        (F.col("received_ms") - source_ts_ms).alias("latency_ms"),
        F.to_json(plain).alias("data"),
    )


def _position_desc() -> list[Column]:
    return [F.col(c).desc() for c in POSITION]


def recent_events(feed: DataFrame, n: int = 50) -> DataFrame:
    """The n events with the greatest position, greatest first."""
    return feed.orderBy(*_position_desc()).limit(n)


def after_position(cursor: tuple[int, str, int, int]) -> Column:
    """Events whose position is strictly greater than ``cursor``."""
    r, t, p, o = cursor
    rc, tc, pc, oc = (F.col(c) for c in POSITION)
    return (rc > r) | (
        (rc == r) & ((tc > t) | ((tc == t) & ((pc > p) | ((pc == p) & (oc > o)))))
    )


def received_since(cursor: tuple[int, str, int, int]) -> Column:
    """A filter on stored messages that keeps all events at or after the cursor's time.
    It compares the stored column itself, so a scan can skip older row groups."""
    return F.col("timestamp") >= F.timestamp_millis(F.lit(cursor[0]))


def events_since(feed: DataFrame, cursor: tuple[int, str, int, int]) -> DataFrame:
    """Events strictly after the cursor, oldest first."""
    return feed.where(after_position(cursor)).orderBy(*[F.col(c).asc() for c in POSITION])


def op_label(op: Column) -> Column:
    out = op
    for code, label in reversed(list(OP_LABELS.items())):
        out = F.when(op == code, F.lit(label)).otherwise(out)
    return out


def filter_events(feed: DataFrame, kind: str = "ALL") -> DataFrame:
    """Events labelled INSERT, SNAPSHOT, UPDATE or DELETE (unknown codes keep
    their code) and kept when the label equals ``kind``; ``ALL`` keeps all."""
    labelled = feed.withColumn("label", op_label(F.col("op")))
    if kind == "ALL":
        return labelled
    return labelled.where(F.col("label") == kind)


def _utc_day_ms(day: dt.date) -> tuple[int, int]:
    start = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() * 1000)
    return start, start + 86_400_000


def event_counters(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: total events, events received on as_of's UTC date, and the
    receipt time and latency of the event with the greatest position."""
    start, stop = _utc_day_ms(as_of.date())
    last = F.max(F.struct(*[F.col(c) for c in POSITION], F.col("latency_ms").alias("lat")))
    return feed.agg(
        F.count(F.lit(1)).alias("events_total"),
        F.count_if((F.col("received_ms") >= start) & (F.col("received_ms") < stop)).alias(
            "events_today"
        ),
        last.alias("_last"),
    ).select(
        "events_total",
        "events_today",
        F.col("_last.received_ms").alias("last_event_ms"),
        F.col("_last.lat").alias("last_latency_ms"),
    )


def received_day(received_ms: Column) -> Column:
    """UTC date of a receipt time in epoch milliseconds."""
    return F.to_date(times.from_epoch_ms(received_ms))


def events_per_day(feed: DataFrame) -> DataFrame:
    """Events per UTC day of receipt."""
    return feed.groupBy(received_day(F.col("received_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def feed_latency_percentiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per table and UTC day of receipt: event counts and approximate median,
    95th and 99th percentile latency (each an observed latency whose rank is
    within 1/accuracy of the exact rank)."""
    lat = F.col("latency_ms")
    return feed.groupBy("table", received_day(F.col("received_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(lat).alias("with_latency"),
        F.percentile_approx(lat, 0.5, accuracy).cast("bigint").alias("p50_ms"),
        F.percentile_approx(lat, 0.95, accuracy).cast("bigint").alias("p95_ms"),
        F.percentile_approx(lat, 0.99, accuracy).cast("bigint").alias("p99_ms"),
    )
