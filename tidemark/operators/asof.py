"""Attribute values as of an event's time, without hot-key concentration.

``value_as_of`` gives every event (say, an order) the value (say, the city)
that its key (the customer) had at the event's time: the latest version at or
before it, or the key's first version for events before any version. An
equi-join on the key would pair every event with every version of its key,
which explodes for a hot key; a window per key would put a hot key in one task.

Instead, events and versions are merged into one timeline cut into chunks of
one key and one span of ``CHUNK_SECONDS``. Each chunk is forward-filled on its
own (a window per chunk), so a hot key's rows spread over as many tasks as it
has active spans. What crosses a boundary travels through a small table with
one row per (key, active span): the value in force at the end of each earlier
span, and the key's first value. Its window per key holds one row per active
span, which the calendar bounds however many rows the key has. Nothing is paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_SECONDS = 600  # about 50,000 chunks a year for a key that is always active


def _chunk(time: str) -> Column:
    """Number of the span that a time without zone lies in."""
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time).cast("timestamp_ntz"))
    return F.floor(since / CHUNK_SECONDS)


def value_as_of(
    events: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """``events`` with ``value`` added as of their ``time``.

    ``versions`` holds ``key``, ``_valid_from`` and ``value``, at most one row
    per (key, _valid_from). A version applies from its ``_valid_from`` on, so an
    event at exactly that time sees it; a version whose value is NULL is in
    force like any other. Events with a NULL key or time get NULL.
    """
    event_cols = events.columns
    boxed = T.StructType([T.StructField("v", versions.schema[value].dataType)])
    event_type = events.select(F.struct(*event_cols)).schema[0].dataType
    timeline = events.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(boxed).alias("_v"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_event"),
    ).unionByName(
        versions.select(
            F.col(key).alias("_k"),
            F.col("_valid_from").alias("_t"),
            F.lit(0).alias("_kind"),
            # Boxed, so that a version whose value is NULL still counts.
            F.struct(F.col(value).alias("v")).alias("_v"),
            F.lit(None).cast(event_type).alias("_event"),
        )
    )
    placed = timeline.where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).withColumn(
        "_span", _chunk("_t")
    )
    order = [F.col("_t"), F.col("_kind")]
    in_span = Window.partitionBy("_k", "_span").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = placed.withColumn("_local", F.last("_v", ignorenulls=True).over(in_span))

    # One row per (key, active span): the span's last and first version, if any.
    spans = placed.groupBy("_k", "_span").agg(
        F.max(F.when(F.col("_kind") == 0, F.struct(*order, F.col("_v")))).alias("_last"),
        F.min(F.when(F.col("_kind") == 0, F.struct(*order, F.col("_v")))).alias("_first"),
    )
    earlier_spans = Window.partitionBy("_k").orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole_key = Window.partitionBy("_k")
    carry = spans.select(
        "_k",
        "_span",
        F.last(F.col("_last._v"), ignorenulls=True).over(earlier_spans).alias("_carry"),
        F.min("_first").over(whole_key).getField("_v").alias("_first_value"),
    )
    placed_events = (
        filled.where(F.col("_kind") == 1)
        .join(carry, ["_k", "_span"], "left")
        .select(
            "_event.*",
            F.coalesce(F.col("_local"), F.col("_carry"), F.col("_first_value"))
            .getField("v")
            .alias(value),
        )
    )
    unplaced = events.where(F.col(key).isNull() | F.col(time).isNull()).withColumn(
        value, F.lit(None).cast(versions.schema[value].dataType)
    )
    return placed_events.unionByName(unplaced)


def versions_by_time(raw: DataFrame, key: str, value: str, time: str = "_source_ts") -> DataFrame:
    """One version per (key, time) from a change log: non-delete changes with a
    key and a time; at equal times the highest LSN (then capture time, then
    value) wins."""
    live = raw.where((F.col("_op") != "d") & F.col(key).isNotNull() & F.col(time).isNotNull())
    winner: Column = F.max(
        F.struct(
            F.col("_source_lsn").alias("lsn"),
            F.col("_event_ts").alias("ets"),
            F.col(value).alias("v"),
        )
    )
    return live.groupBy(F.col(key).alias(key), F.col(time).alias("_valid_from")).agg(
        winner.getField("v").alias(value)
    )


def value_history(versions: DataFrame, key: str, value: str) -> DataFrame:
    """Periods of constant value per key (a type-2 history): ``key, value,
    valid_from, valid_to`` (NULL for the period still in force) and
    ``version``, numbering a key's periods from 1. Consecutive versions with
    the same value (NULL included) form one period.

    Work is split by (key, span) as in ``value_as_of``: runs are found and
    numbered inside each span, and the three facts that cross boundaries
    (the previous span's last value, the next span's first period start, the
    periods before a span) travel through one-row-per-(key, active span) tables,
    so a key with very many versions never lands in one task."""
    v = versions.select(
        F.col(key).alias("_k"), F.col("_valid_from").alias("_t"), F.col(value).alias("_v")
    ).withColumn("_span", _chunk("_t"))
    in_span = Window.partitionBy("_k", "_span").orderBy("_t")
    per_span = v.groupBy("_k", "_span").agg(
        F.max(F.struct("_t", F.struct(F.col("_v").alias("v")).alias("b"))).alias("_last")
    )
    spans = Window.partitionBy("_k").orderBy("_span")
    previous = per_span.select(
        "_k", "_span", F.lag(F.col("_last.b")).over(spans).alias("_prev_span_last")
    )
    marked = (
        v.join(previous, ["_k", "_span"])
        .withColumn("_before", F.lag(F.struct(F.col("_v").alias("v"))).over(in_span))
        .withColumn("_before", F.coalesce("_before", "_prev_span_last"))
        .withColumn(
            "_starts",
            F.col("_before").isNull() | ~F.col("_before.v").eqNullSafe(F.col("_v")),
        )
    )
    runs = marked.where("_starts").select("_k", "_span", "_t", "_v")
    run_spans = runs.groupBy("_k", "_span").agg(
        F.min("_t").alias("_first_start"), F.count(F.lit(1)).alias("_n")
    )
    carry = run_spans.select(
        "_k",
        "_span",
        F.lead("_first_start").over(spans).alias("_next_span_start"),
        F.coalesce(
            F.sum("_n").over(spans.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_runs_before"),
    )
    return (
        runs.join(carry, ["_k", "_span"])
        .select(
            F.col("_k").alias(key),
            F.col("_v").alias(value),
            F.col("_t").alias("valid_from"),
            F.coalesce(F.lead("_t").over(in_span), F.col("_next_span_start")).alias("valid_to"),
            (F.col("_runs_before") + F.row_number().over(in_span)).cast("int").alias("version"),
        )
    )
