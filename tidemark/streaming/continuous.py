"""Continuously maintained results: current order state, daily revenue, the
live feed tail and per-day feed counters.

The state-keeping jobs run ``foreachBatch`` over a stream of raw changes: each
micro-batch is merged into the newest state version and the result is written
as the version named by the batch id (see ``StateStore``). Structured
Streaming records a batch as done only after the function returns, so a stop
at any point replays at most the unfinished batch, which rewrites its own
version from the same inputs. No watermark is used: late changes are never
dropped, the LSN ranking decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import feed, metrics, state
from tidemark.sources.messages import MessageSource
from tidemark.streaming.state_store import StateStore


@dataclass
class OrderStateStream:
    """Current order state kept equal to a full rebuild as changes stream in."""

    store: StateStore
    checkpoint: str

    def on_batch(self, changes: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_id, changes)

    def start(self, changes: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = changes.writeStream.foreachBatch(self.on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()

    def current_orders(self) -> DataFrame:
        rows = self.store.current()
        return state.orders_view(rows)


def _date_of(df: DataFrame) -> DataFrame:
    return df.select(F.to_date("created_at").alias("date"))


@dataclass
class DailyRevenueStream:
    """Daily revenue kept current as order changes stream in.

    Each micro-batch merges its changes into the order state, finds the days
    the batch touched (the old and new order date of every changed key), and
    recomputes only those days from the new state; all other days are carried
    over from the previous version. The daily table has one row per calendar
    day, so it stays small whatever the order volume."""

    orders: StateStore
    daily: StateStore
    checkpoint: str

    def on_batch(self, changes: DataFrame, batch_id: int) -> None:
        previous = self.orders.latest_before(batch_id)
        old_state = self.orders.read(previous) if previous is not None else None
        new_state = self.orders.merge(batch_id, changes)
        touched = changes.select(F.col("id").alias("_id")).distinct()

        def days_of(orders: DataFrame) -> DataFrame:
            # Changes without an id form one order, so NULL must meet NULL.
            return _date_of(orders.join(touched, F.col("id").eqNullSafe(F.col("_id")), "left_semi"))

        days = days_of(new_state)
        if old_state is not None:
            days = days.unionByName(days_of(old_state))
        # One row per calendar day the batch touched: bounded by the span of
        # order dates, not by order volume, so it is broadcast to every task.
        days = F.broadcast(days.distinct())
        current = state.orders_view(new_state)
        affected = current.join(
            days, F.to_date(current["created_at"]).eqNullSafe(days["date"]), "left_semi"
        )
        fresh = metrics.daily_revenue(affected)
        prior_daily = self.daily.latest_before(batch_id)
        if prior_daily is None:
            merged = fresh
        else:
            kept = self.daily.read(prior_daily)
            kept = kept.join(days, kept["date"].eqNullSafe(days["date"]), "left_anti")
            merged = kept.unionByName(fresh)
        self.daily.write_version(batch_id, merged)

    def start(self, changes: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = changes.writeStream.foreachBatch(self.on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()

    def current(self) -> DataFrame:
        return self.daily.current().orderBy(F.col("date").desc_nulls_last())


def feed_tail(messages: DataFrame) -> DataFrame:
    """The feed over a message stream, stamped with the micro-batch time."""
    return feed.event_feed(messages, received=F.unix_millis(F.current_timestamp()))


def live_feed(spark, source: MessageSource) -> DataFrame:
    """The live feed of a broker: the shop's topics, without waiting for more, starting at the latest offset
    (only changes from now on), stamped with receipt times. Stored message
    folders have no offsets, so a file source is read from its start."""
    return feed_tail(source.stream(spark, starting="latest", flush=False))


@dataclass
class DailyCounterStream:
    """Per-day feed event counts as streaming state (one row per UTC receipt
    day). Each micro-batch writes the whole, small, count table as a version,
    so restarts resume from the checkpointed state and a retried batch rewrites
    its own version."""

    out: StateStore
    checkpoint: str
    state_partitions: int = 8
    """Partitions of the streaming state. The state holds one row per day, so
    a few partitions serve any volume; Spark fixes the number in the
    checkpoint when the query first starts."""

    def on_batch(self, counts: DataFrame, batch_id: int) -> None:
        self.out.write_version(batch_id, counts)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        spark = messages.sparkSession
        counts = feed.events_per_day(feed.event_feed(messages))
        writer = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"}))
        )
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions))
        try:
            return writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    def current(self) -> DataFrame:
        return self.out.current()
