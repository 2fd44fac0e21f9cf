"""Packaged jobs for the five metric tables, their top-k views and the
deletion-policy comparisons, with equivalent DuckDB SQL for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import metrics, state
from tidemark.plans.common import load
from tidemark.plans.current_state import (
    CLEANED_CUSTOMERS_SQL,
    CLEANED_ORDERS_APPLY_DELETES_SQL,
    CLEANED_ORDERS_SQL,
    CURRENT_ORDER_ITEMS_SQL,
    CURRENT_PRODUCTS_SQL,
)


def _daily_sql(orders_sql: str) -> str:
    return f"""
SELECT CAST(created_at AS DATE) AS date,
       count(*) AS order_count,
       CAST(sum(total_cents) AS DOUBLE) / 100.0 AS revenue_usd,
       CAST(sum(total_cents) AS DOUBLE) / count(total_cents) / 100.0 AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_orders
FROM ({orders_sql}) o
GROUP BY 1
ORDER BY 1 DESC NULLS LAST
"""


DAILY_REVENUE_SQL = _daily_sql(CLEANED_ORDERS_SQL)
DAILY_REVENUE_APPLY_DELETES_SQL = _daily_sql(CLEANED_ORDERS_APPLY_DELETES_SQL)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, average value, buyers and deliveries per order date."""
    return metrics.daily_revenue(state.cleaned_orders(load(spark, data_dir, "orders_raw")))


def daily_revenue_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with cancelled (deleted) orders left out."""
    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"), deletes=state.APPLY)
    return metrics.daily_revenue(orders)


CUSTOMER_LTV_SQL = f"""
SELECT c.id, c.name, c.email, c.city,
       count(*) AS total_orders,
       CAST(sum(o.total_cents) AS DOUBLE) / 100.0 AS lifetime_value_usd,
       CAST(sum(o.total_cents) AS DOUBLE) / count(o.total_cents) / 100.0 AS avg_order_value,
       max(o.created_at) AS last_order_at
FROM ({CLEANED_CUSTOMERS_SQL}) c
JOIN ({CLEANED_ORDERS_SQL}) o ON o.customer_id = c.id
WHERE o.status = 'delivered'
GROUP BY c.id, c.name, c.email, c.city
ORDER BY lifetime_value_usd DESC NULLS LAST, c.id
"""


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer over delivered orders."""
    customers = state.cleaned_customers(load(spark, data_dir, "customers_raw"))
    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"))
    return metrics.customer_ltv(customers, orders)


ORDER_FUNNEL_SQL = f"""
SELECT status, count(*) AS order_count, CAST(sum(total_cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM ({CLEANED_ORDERS_SQL}) o
GROUP BY status
ORDER BY CASE status WHEN 'pending' THEN 0 WHEN 'processing' THEN 1 WHEN 'shipped' THEN 2
              WHEN 'delivered' THEN 3 ELSE 4 END, status NULLS LAST
"""


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per status, in stage order."""
    return metrics.order_funnel(state.cleaned_orders(load(spark, data_dir, "orders_raw")))


REVENUE_BY_CITY_SQL = f"""
SELECT c.city, count(*) AS orders, CAST(sum(o.total_cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM ({CLEANED_ORDERS_SQL}) o JOIN ({CLEANED_CUSTOMERS_SQL}) c ON o.customer_id = c.id
WHERE c.city IS NOT NULL
GROUP BY c.city
ORDER BY revenue_usd DESC NULLS LAST, c.city
"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per current customer city."""
    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"))
    customers = state.cleaned_customers(load(spark, data_dir, "customers_raw"))
    return metrics.revenue_by_city(orders, customers)


TOP_PRODUCTS_SQL = f"""
SELECT i.product_id, p.name AS product_name, p.category,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.quantity * i.price_cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM ({CURRENT_ORDER_ITEMS_SQL}) i JOIN ({CURRENT_PRODUCTS_SQL}) p ON i.product_id = p.id
GROUP BY i.product_id, p.name, p.category
ORDER BY revenue_usd DESC NULLS LAST, i.product_id
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product from current order lines."""
    items = state.current_order_items(load(spark, data_dir, "order_items_raw"))
    products = state.current_products(load(spark, data_dir, "products_raw"))
    return metrics.top_products(items, products)


LATEST_DAILY_REVENUE_SQL = f"SELECT * FROM ({DAILY_REVENUE_SQL}) ORDER BY date DESC NULLS LAST LIMIT 30"


def latest_daily_revenue(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The n most recent days that have orders."""
    return metrics.latest_daily_revenue(daily_revenue(spark, data_dir), n)


TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_value_usd DESC NULLS LAST, id) AS INTEGER) AS rank, *
FROM ({CUSTOMER_LTV_SQL}) ORDER BY rank LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest lifetime-value customers, numbered."""
    return metrics.top_customers(customer_ltv(spark, data_dir), n)


BEST_SELLING_PRODUCTS_SQL = (
    f"SELECT * FROM ({TOP_PRODUCTS_SQL}) ORDER BY revenue_usd DESC NULLS LAST, product_id LIMIT 10"
)


def best_selling_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest-revenue products."""
    return metrics.best_selling_products(top_products(spark, data_dir), n)


TOP_CITIES_SQL = f"SELECT * FROM ({REVENUE_BY_CITY_SQL}) ORDER BY revenue_usd DESC NULLS LAST, city LIMIT 10"


def top_cities(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest-revenue cities."""
    return metrics.top_cities(revenue_by_city(spark, data_dir), n)


DELETION_IMPACT_SQL = f"""
WITH ign AS ({CLEANED_ORDERS_SQL}), app AS ({CLEANED_ORDERS_APPLY_DELETES_SQL}),
ghosts AS (SELECT * FROM ign WHERE NOT EXISTS (SELECT 1 FROM app WHERE app.id IS NOT DISTINCT FROM ign.id)),
g AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS ghost_orders, sum(total_cents) AS gc
      FROM ghosts GROUP BY 1),
d AS (SELECT CAST(created_at AS DATE) AS date, sum(total_cents) AS dc FROM ign GROUP BY 1)
SELECT g.date, g.ghost_orders, CAST(g.gc AS DOUBLE) / 100.0 AS ghost_revenue_usd,
       CASE WHEN d.dc <> 0 THEN CAST(g.gc AS DOUBLE) / CAST(d.dc AS DOUBLE) END AS share_of_revenue
FROM g JOIN d ON g.date IS NOT DISTINCT FROM d.date
ORDER BY g.date DESC NULLS LAST
"""


def deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, cancelled orders that the ignore-deletes rule still counts."""
    raw = load(spark, data_dir, "orders_raw")
    return metrics.deletion_impact(state.orders_with_cancellation(raw))


# The exact counts that the estimate is checked against.
EXACT_DAILY_BUYERS_SQL = f"""
SELECT CAST(created_at AS DATE) AS date, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers_approx
FROM ({CLEANED_ORDERS_SQL}) o GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, exact order count and approximate distinct buyers."""
    return metrics.approx_daily_buyers(state.cleaned_orders(load(spark, data_dir, "orders_raw")))


STAGE_DURATIONS_SQL = """
WITH c AS (
  SELECT id, status, _source_lsn, _event_ts, _source_ts FROM orders_raw
  WHERE _op IN ('r', 'c', 'u') AND id IS NOT NULL AND _source_lsn IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, status
                                 ORDER BY _source_lsn, _event_ts NULLS FIRST, _source_ts NULLS FIRST) AS rn
    FROM c) WHERE rn = 1
), spans AS (
  SELECT id, status, _source_ts AS entered_at,
         lead(_source_ts) OVER (PARTITION BY id ORDER BY _source_lsn, _event_ts NULLS FIRST,
                                _source_ts NULLS FIRST, status NULLS FIRST) AS left_at
  FROM firsts
)
SELECT status, CAST(entered_at AS DATE) AS day, count(*) AS entered, count(left_at) AS "left",
       avg(date_diff('microsecond', entered_at, left_at) / 3.6e9) AS avg_hours,
       max(date_diff('microsecond', entered_at, left_at) / 3.6e9) AS max_hours
FROM spans GROUP BY 1, 2
ORDER BY day NULLS LAST, CASE status WHEN 'pending' THEN 0 WHEN 'processing' THEN 1 WHEN 'shipped' THEN 2
         WHEN 'delivered' THEN 3 ELSE 4 END, status NULLS LAST
"""


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status and day entered: orders entering, leaving, and hours spent,
    from the order change log."""
    return metrics.stage_durations(state.status_spans(load(spark, data_dir, "orders_raw")))


REVENUE_BY_CITY_AT_ORDER_TIME_SQL = f"""
WITH v0 AS (
  SELECT id, _source_ts AS valid_from, city,
         row_number() OVER (PARTITION BY id, _source_ts
                            ORDER BY _source_lsn DESC NULLS LAST, _event_ts DESC NULLS LAST,
                                     city DESC NULLS LAST) AS rn
  FROM customers_raw WHERE _op <> 'd' AND id IS NOT NULL AND _source_ts IS NOT NULL
), v AS (SELECT id, valid_from, city FROM v0 WHERE rn = 1),
firsts AS (SELECT id, arg_min(city, valid_from) AS first_city FROM v GROUP BY id),
o AS (SELECT * FROM ({CLEANED_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
placed AS (
  SELECT o.id, o.total_cents, CASE WHEN v.id IS NOT NULL THEN v.city ELSE f.first_city END AS city
  FROM o ASOF LEFT JOIN v ON o.customer_id = v.id AND o.created_at >= v.valid_from
  LEFT JOIN firsts f ON f.id = o.customer_id
)
SELECT city, count(*) AS orders, CAST(sum(total_cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM placed WHERE city IS NOT NULL GROUP BY city ORDER BY revenue_usd DESC NULLS LAST, city
"""


def revenue_by_city_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per the customer's city when each order was placed
    (the customer change log gives the city in force at that time)."""
    from tidemark.operators import asof

    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"))
    versions = asof.versions_by_time(load(spark, data_dir, "customers_raw"), "id", "city")
    placed = asof.value_as_of(
        orders.select("id", "customer_id", "total_cents", "created_at"),
        versions.withColumnRenamed("id", "customer_id"),
        key="customer_id",
        time="created_at",
        value="city",
    )
    return metrics.revenue_by_city_at_order_time(orders, placed)
