"""Declarations of the captured tables.

A ``TableSpec`` names one source table, the broker topic its changes arrive on,
the raw table they land in, and its source columns with their kinds. Decoding,
table creation and state rebuilding are all driven by these specs, so adding a
keyed table is a matter of declaring it here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column kinds of source rows: 64-bit integers, text, and source timestamps
# (ISO-8601 text or epoch microseconds on the wire, naive UTC at rest).
LONG = "long"
TEXT = "text"
TIME = "time"

_SPARK_TYPES = {LONG: T.LongType(), TEXT: T.StringType(), TIME: T.TimestampNTZType()}

# Capture metadata carried by every raw table, in stored order.
METADATA_FIELDS = [
    T.StructField("_op", T.StringType()),
    T.StructField("_event_ts", T.TimestampNTZType()),
    T.StructField("_source_ts", T.TimestampNTZType()),
    T.StructField("_source_lsn", T.LongType()),
    T.StructField("_deleted", T.BooleanType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
]

# The raw tables' day partition column, the UTC date of _source_ts.
DAY_COLUMN = "_source_ts_day"

# Message coordinates that the ingest job stores with each landed change.
PROVENANCE_FIELDS = [
    T.StructField("_topic", T.StringType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()),
]


@dataclass(frozen=True)
class TableSpec:
    name: str
    topic: str
    raw_table: str
    columns: tuple[tuple[str, str], ...]
    key: str = "id"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _SPARK_TYPES[k]) for c, k in self.columns])

    def raw_schema(self) -> T.StructType:
        """Source columns then capture metadata, all nullable, as stored."""
        return T.StructType(self.source_schema().fields + METADATA_FIELDS)

    def partitioned_schema(self) -> T.StructType:
        """Stored layout of a landed raw table: raw columns, message
        coordinates, then the day partition column."""
        return T.StructType(
            self.raw_schema().fields + PROVENANCE_FIELDS + [T.StructField(DAY_COLUMN, T.DateType())]
        )


CUSTOMERS = TableSpec(
    "customers",
    "shop.public.customers",
    "customers_raw",
    (("id", LONG), ("name", TEXT), ("email", TEXT), ("city", TEXT), ("created_at", TIME)),
)
PRODUCTS = TableSpec(
    "products",
    "shop.public.products",
    "products_raw",
    (
        ("id", LONG),
        ("sku", TEXT),
        ("name", TEXT),
        ("category", TEXT),
        ("price_cents", LONG),
        ("created_at", TIME),
    ),
)
ORDERS = TableSpec(
    "orders",
    "shop.public.orders",
    "orders_raw",
    (
        ("id", LONG),
        ("customer_id", LONG),
        ("status", TEXT),
        ("total_cents", LONG),
        ("created_at", TIME),
        ("updated_at", TIME),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "shop.public.order_items",
    "order_items_raw",
    (
        ("id", LONG),
        ("order_id", LONG),
        ("product_id", LONG),
        ("quantity", LONG),
        ("price_cents", LONG),
    ),
)

SHOP_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
RAW_TABLES: tuple[str, ...] = tuple(s.raw_table for s in SHOP_TABLES)

# Topics the shop connector publishes; the ingest job subscribes by this pattern
# so that topics created later are picked up too.
TOPIC_PATTERN = r"^shop\.public\..*"

# Order status flow, in stage order.
STAGES: tuple[str, ...] = ("pending", "processing", "shipped", "delivered")

# Message columns as the broker source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def spec_for_raw(raw_table: str) -> TableSpec:
    for spec in SHOP_TABLES:
        if spec.raw_table == raw_table:
            return spec
    raise KeyError(raw_table)
