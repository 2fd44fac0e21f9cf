"""Packaged decoding jobs over stored broker messages and change envelopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import decode, snapshot, state
from tidemark.plans.common import DECODE_NOW, load
from tidemark.session import new_run_dir
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tidemark.streaming import reprocess
from tidemark.streaming.ingest import DEAD_LETTER_SCHEMA, IngestLayout

ROUTE_BY_TOPIC_SQL = """
SELECT topic, "partition", "offset",
       CASE topic WHEN 'shop.public.customers' THEN 'customers_raw'
                  WHEN 'shop.public.products' THEN 'products_raw'
                  WHEN 'shop.public.orders' THEN 'orders_raw'
                  WHEN 'shop.public.order_items' THEN 'order_items_raw' END AS raw_table
FROM change_messages
"""


def route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table each stored message lands in (NULL when unmapped)."""
    return decode.route_by_topic(load(spark, data_dir, "change_messages"))


DROP_TOMBSTONES_SQL = "SELECT * FROM change_messages WHERE value IS NOT NULL"


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages without the NULL-valued tombstones."""
    return decode.drop_tombstones(load(spark, data_dir, "change_messages"))


UNWRAP_ORDER_ENVELOPES_SQL = """
SELECT img.id, img.customer_id, img.status, img.total_cents, img.created_at, img.updated_at,
       op AS __op, ts_ms AS __ts_ms, source.ts_ms AS __source_ts_ms, source.lsn AS __source_lsn,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM (SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img FROM order_envelopes)
"""


def unwrap_order_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested order change envelopes as flat row images with connector fields."""
    return decode.unwrap_envelope(load(spark, data_dir, "order_envelopes"))


def split_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages that cannot land in a raw table, with their reason."""
    return decode.split_dead_letters(load(spark, data_dir, "change_messages"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and reason with first and last broker time."""
    messages = load(spark, data_dir, "change_messages")
    rejected = decode.classify(messages).where(
        ~F.col("_status").isin(decode.ACCEPTED, decode.TOMBSTONE)
    )
    return decode.dead_letter_summary(rejected.withColumnRenamed("_status", "reason"))


def decode_order_messages(
    spark: SparkSession, data_dir: str, now: dt.datetime = DECODE_NOW
) -> DataFrame:
    """Accepted order messages as typed orders_raw rows."""
    return decode.decode_messages(load(spark, data_dir, "change_messages"), ORDERS, now)


def decode_customer_messages(
    spark: SparkSession, data_dir: str, now: dt.datetime = DECODE_NOW
) -> DataFrame:
    """Accepted customer messages as typed customers_raw rows."""
    return decode.decode_messages(load(spark, data_dir, "change_messages"), CUSTOMERS, now)


def decode_product_messages(
    spark: SparkSession, data_dir: str, now: dt.datetime = DECODE_NOW
) -> DataFrame:
    """Accepted product messages as typed products_raw rows."""
    return decode.decode_messages(load(spark, data_dir, "change_messages"), PRODUCTS, now)


def decode_order_item_messages(
    spark: SparkSession, data_dir: str, now: dt.datetime = DECODE_NOW
) -> DataFrame:
    """Accepted order-line messages as typed order_items_raw rows."""
    return decode.decode_messages(load(spark, data_dir, "change_messages"), ORDER_ITEMS, now)


# Default seed point of the product snapshot: connector start.
SNAPSHOT_LSN = 1
SNAPSHOT_TS = dt.datetime(2025, 7, 1)


def snapshot_products_as_messages(
    spark: SparkSession, data_dir: str, lsn: int = SNAPSHOT_LSN, ts: dt.datetime = SNAPSHOT_TS
) -> DataFrame:
    """Current products as snapshot-read change messages for seeding the log."""
    rows = state.latest_by_key(load(spark, data_dir, "products_raw"))
    return snapshot.snapshot_as_changes(rows, PRODUCTS, lsn, ts)


def dead_letter_reprocess(
    spark: SparkSession, data_dir: str, now: dt.datetime = DECODE_NOW
) -> DataFrame:
    """Set the stored messages' dead letters aside, then land those that a lenient
    decoder can read; a row per message landed."""
    messages = load(spark, data_dir, "change_messages")
    layout = IngestLayout(new_run_dir(spark, "reprocess"))
    letters = decode.classify(messages).where(~F.col("_status").isin(decode.ACCEPTED, decode.TOMBSTONE))
    letters.withColumnRenamed("_status", "reason").select(DEAD_LETTER_SCHEMA.fieldNames()).write.parquet(
        layout.dead_letters
    )
    reprocess.land_dead_letters(spark, layout, now=now)
    return reprocess.recovered_rows(spark, layout)
