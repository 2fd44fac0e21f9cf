"""Packaged jobs that rebuild current state from the stored change logs.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables (registered as views under their own names); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import state
from tidemark.plans.common import CUTOFF, load
from tidemark.sources.tables import raw_day_range
from tidemark.specs import spec_for_raw


def _latest_sql(table: str, deletes: str = "ignore", raw_table: str | None = None) -> str:
    spec = spec_for_raw(raw_table or table)
    columns = spec.raw_schema().fieldNames()
    ties = "".join(f", {c} DESC NULLS LAST" for c in state.tie_breakers(columns, "id", "_source_lsn"))
    if deletes == "ignore":
        return (
            f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY _source_lsn DESC NULLS LAST, _event_ts DESC NULLS LAST{ties}) AS rn "
            f"FROM {table} WHERE _op <> 'd') WHERE rn = 1)"
        )
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
        f"ORDER BY _source_lsn DESC NULLS LAST, "
        f"CASE WHEN _source_lsn IS NULL AND _op = 'd' THEN 0 ELSE 1 END DESC, "
        f"_event_ts DESC NULLS LAST{ties}) AS rn "
        f"FROM {table} WHERE _op IS NOT NULL) WHERE rn = 1 AND _op <> 'd')"
    )


_ORDER_COLUMNS = (
    "id, customer_id, status, total_cents, CAST(total_cents AS DOUBLE) / 100.0 AS total_usd, "
    "created_at, _source_lsn, _event_ts AS last_updated"
)
_CUSTOMER_COLUMNS = "id, name, email, city, created_at, _source_lsn, _event_ts AS last_updated"

CLEANED_ORDERS_SQL = f"SELECT {_ORDER_COLUMNS} FROM {_latest_sql('orders_raw')}"
CLEANED_ORDERS_APPLY_DELETES_SQL = (
    f"SELECT {_ORDER_COLUMNS} FROM {_latest_sql('orders_raw', 'apply')}"
)
CLEANED_CUSTOMERS_SQL = f"SELECT {_CUSTOMER_COLUMNS} FROM {_latest_sql('customers_raw')}"
CLEANED_CUSTOMERS_APPLY_DELETES_SQL = (
    f"SELECT {_CUSTOMER_COLUMNS} FROM {_latest_sql('customers_raw', 'apply')}"
)
CURRENT_PRODUCTS_SQL = (
    f"SELECT id, sku, name, category, price_cents, _source_lsn FROM {_latest_sql('products_raw')}"
)
CURRENT_ORDER_ITEMS_SQL = (
    "SELECT id, order_id, product_id, quantity, price_cents, _source_lsn "
    f"FROM {_latest_sql('order_items_raw')}"
)


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order, delete changes ignored."""
    return state.cleaned_orders(load(spark, data_dir, "orders_raw"))


def cleaned_orders_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order; orders whose latest change is a delete are gone."""
    return state.cleaned_orders(load(spark, data_dir, "orders_raw"), deletes=state.APPLY)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every customer, delete changes ignored."""
    return state.cleaned_customers(load(spark, data_dir, "customers_raw"))


def cleaned_customers_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every customer with real deletion."""
    return state.cleaned_customers(load(spark, data_dir, "customers_raw"), deletes=state.APPLY)


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every product."""
    return state.current_products(load(spark, data_dir, "products_raw"))


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every order line."""
    return state.current_order_items(load(spark, data_dir, "order_items_raw"))


def _cutoff_lit(cutoff: dt.datetime):
    return F.lit(cutoff).cast("timestamp_ntz")


_CUTOFF_TEXT = CUTOFF.strftime("%Y-%m-%d %H:%M:%S")

CHANGES_AFTER_HIGH_WATER_SQL = f"""
WITH target AS (
  SELECT * FROM {_latest_sql("(SELECT * FROM orders_raw WHERE _ingested_at <= TIMESTAMP '" + _CUTOFF_TEXT + "')", raw_table="orders_raw")}
), hw AS (SELECT coalesce(max(_source_lsn), 0) AS lsn FROM target)
SELECT o.* FROM orders_raw o, hw WHERE o._op <> 'd' AND o._source_lsn > hw.lsn
"""


def changes_after_high_water(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """Order changes above the high water of the state built from commits up to
    ``cutoff``; late changes below it are left out, by definition."""
    raw = load(spark, data_dir, "orders_raw")
    built = raw.where(F.col("_ingested_at") <= _cutoff_lit(cutoff))
    return state.changes_above(raw, state.high_water_of_log(built))


MERGE_ORDER_CHANGES_SQL = CLEANED_ORDERS_SQL


def merge_order_changes(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF, deletes: str = state.IGNORE
) -> DataFrame:
    """Build order state from commits up to ``cutoff``, store it as a state
    version, then upsert every later change into it."""
    from tidemark.streaming.state_store import StateStore

    raw = load(spark, data_dir, "orders_raw")
    before = raw.where(F.col("_ingested_at") <= _cutoff_lit(cutoff))
    after = raw.where(F.col("_ingested_at") > _cutoff_lit(cutoff))
    store = StateStore.create(spark, "order-state", deletes=deletes)
    store.write_version(0, store.initial(before))
    merged = store.merge(1, after)
    return state.orders_view(merged)


# Default day range of the raw scan.
FIRST_DAY = dt.date(2026, 1, 1)
LAST_DAY = dt.date(2026, 3, 31)

RAW_DAY_RANGE_SCAN_SQL = f"""
SELECT *, CAST(_source_ts AS DATE) AS _source_ts_day FROM orders_raw
WHERE CAST(_source_ts AS DATE) BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'
"""


def raw_day_range_scan(
    spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Order changes whose source day lies in the range, with the day column."""
    return raw_day_range(load(spark, data_dir, "orders_raw"), first_day, last_day)


CUSTOMER_CITY_HISTORY_SQL = """
WITH v0 AS (
  SELECT id, _source_ts AS valid_from, city,
         row_number() OVER (PARTITION BY id, _source_ts
                            ORDER BY _source_lsn DESC NULLS LAST, _event_ts DESC NULLS LAST,
                                     city DESC NULLS LAST) AS rn
  FROM customers_raw WHERE _op <> 'd' AND id IS NOT NULL AND _source_ts IS NOT NULL
), v AS (
  SELECT id, valid_from, city,
         lag(city) OVER (PARTITION BY id ORDER BY valid_from) AS prev_city,
         row_number() OVER (PARTITION BY id ORDER BY valid_from) AS n
  FROM v0 WHERE rn = 1
), runs AS (SELECT id, city, valid_from FROM v WHERE n = 1 OR prev_city IS DISTINCT FROM city)
SELECT id, city, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER) AS version
FROM runs
"""


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's city over time from the customer change log: periods of
    one city with their start, end (NULL while current) and number."""
    from tidemark.operators import asof

    versions = asof.versions_by_time(load(spark, data_dir, "customers_raw"), "id", "city")
    return asof.value_history(versions, "id", "city")
