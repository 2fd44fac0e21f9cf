"""Packaged streaming jobs. Each drains the stored input as a stream (trigger
``availableNow``) into a fresh folder under the shared root and returns what
was written, so the result can be checked like a batch query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import state
from tidemark.session import ensure_session, new_run_dir
from tidemark.sources.messages import MessageSource, table_stream
from tidemark.sources.tables import table_path
from tidemark.specs import ORDER_ITEMS, ORDERS
from tidemark.streaming import complete_orders, continuous, ingest
from tidemark.streaming.state_store import StateStore

DRAIN = {"availableNow": True}


def ingest_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stored messages through the ingest queries and return one row
    per landed raw row."""
    ensure_session(spark)
    root = new_run_dir(spark, "ingest")
    layout = ingest.IngestLayout(root)
    source = MessageSource(table_path(data_dir, "change_messages"))
    namespace = "shop_" + root.rsplit("-", 1)[-1]
    queries = ingest.start_ingest(spark, source, layout, trigger=DRAIN, namespace=namespace)
    ingest.await_all(queries)
    return ingest.landed_summary(spark, layout)


def event_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed over the stored messages, stamped with batch times."""
    ensure_session(spark)
    root = new_run_dir(spark, "feed-tail")
    events = continuous.live_feed(spark, MessageSource(table_path(data_dir, "change_messages")))
    q = (
        events
        .writeStream.format("parquet")
        .option("path", f"{root}/events")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**DRAIN)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/events")


def event_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day feed event counts kept as streaming state."""
    ensure_session(spark)
    root = new_run_dir(spark, "feed-counters")
    job = continuous.DailyCounterStream(StateStore(spark, f"{root}/counts"), f"{root}/_checkpoint")
    messages = MessageSource(table_path(data_dir, "change_messages")).stream(spark, pattern=".*")
    job.start(messages, DRAIN).awaitTermination()
    return job.current()


def _orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "orders_raw"), ORDERS.raw_schema())


def merge_order_changes_stream(
    spark: SparkSession, data_dir: str, deletes: str = state.IGNORE
) -> DataFrame:
    """Current order state maintained by upserting each micro-batch."""
    ensure_session(spark)
    root = new_run_dir(spark, "order-state-stream")
    job = continuous.OrderStateStream(
        StateStore(spark, f"{root}/state", deletes=deletes), f"{root}/_checkpoint"
    )
    job.start(_orders_stream(spark, data_dir), DRAIN).awaitTermination()
    return job.current_orders()


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue maintained as order changes stream in."""
    ensure_session(spark)
    root = new_run_dir(spark, "daily-revenue-stream")
    job = continuous.DailyRevenueStream(
        StateStore(spark, f"{root}/orders"), StateStore(spark, f"{root}/daily"), f"{root}/_checkpoint"
    )
    job.start(_orders_stream(spark, data_dir), DRAIN).awaitTermination()
    return job.current()


COMPLETE_ORDERS_SQL = """
WITH o AS (
  SELECT * FROM orders_raw WHERE _op = 'c' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at, _source_lsn DESC NULLS LAST,
    _event_ts DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items_raw WHERE _op = 'c' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at, _source_lsn DESC NULLS LAST,
    _event_ts DESC NULLS LAST, order_id DESC NULLS LAST) = 1
), t AS (
  SELECT DISTINCT o.id, greatest(o._ingested_at, i._ingested_at) AS released_at FROM o JOIN i ON i.order_id = o.id
), s AS (
  SELECT t.id, t.released_at, sum(coalesce(i.quantity * i.price_cents, 0)) AS amount,
         list(struct_pack(line_id := i.id, product_id := i.product_id, quantity := i.quantity,
                          price_cents := i.price_cents) ORDER BY i.id) AS lines
  FROM t JOIN i ON i.order_id = t.id AND i._ingested_at <= t.released_at GROUP BY ALL
)
SELECT o.id, o.customer_id, o.total_cents, o.created_at, s.released_at, s.lines
FROM s JOIN o USING (id) WHERE s.amount = o.total_cents
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.released_at) = 1
"""


def complete_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders with their lines, each released once when both have landed."""
    ensure_session(spark)
    root = new_run_dir(spark, "complete-orders")
    lines = table_stream(spark, table_path(data_dir, "order_items_raw"), ORDER_ITEMS.raw_schema())
    released = f"{root}/released"
    complete_orders.start_releases(
        _orders_stream(spark, data_dir), lines, released, f"{root}/_checkpoint", DRAIN
    ).awaitTermination()
    return spark.read.parquet(released)
