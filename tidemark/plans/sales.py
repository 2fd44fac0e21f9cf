"""Packaged jobs on how customers buy: baskets, documents, retention, cubes, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import baskets, cohorts, documents, metrics, state
from tidemark.plans.common import load, store
from tidemark.plans.current_state import (
    CLEANED_CUSTOMERS_SQL,
    CLEANED_ORDERS_SQL,
    CURRENT_ORDER_ITEMS_SQL,
    CURRENT_PRODUCTS_SQL,
)

# Default day from which the forecasts look ahead.
FORECAST_FROM = dt.date(2027, 1, 1)


def _current(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Current orders, customers, lines and products, stored."""
    built = {
        "orders": state.cleaned_orders(load(spark, data_dir, "orders_raw")),
        "customers": state.cleaned_customers(load(spark, data_dir, "customers_raw")),
        "items": state.current_order_items(load(spark, data_dir, "order_items_raw")),
        "products": state.current_products(load(spark, data_dir, "products_raw")),
    }
    return {name: store(df, f"current-{name}") for name, df in built.items()}


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (
  SELECT DISTINCT order_id, product_id FROM ({CURRENT_ORDER_ITEMS_SQL}) i
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id, b.product_id, count(*), any_value(x.n), any_value(y.n),
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought) / any_value(x.n) / any_value(y.n)
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY 1, 2
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance."""
    items = state.current_order_items(load(spark, data_dir, "order_items_raw"))
    return baskets.products_bought_together(items, store)


ORDER_DOCUMENTS_SQL = f"""
SELECT o.id, o.customer_id, c.name AS customer_name, c.city, o.status, o.total_cents, o.created_at,
       coalesce((SELECT list({{'line_id': i.id, 'product_id': i.product_id, 'product_name': p.name,
                               'quantity': i.quantity, 'price_cents': i.price_cents}} ORDER BY i.id NULLS LAST)
                 FROM ({CURRENT_ORDER_ITEMS_SQL}) i LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON p.id = i.product_id
                 WHERE i.order_id = o.id), []) AS lines
FROM ({CLEANED_ORDERS_SQL}) o LEFT JOIN ({CLEANED_CUSTOMERS_SQL}) c ON c.id = o.customer_id
WHERE o.id IS NOT NULL
"""


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete document per current order, for a search index or an order page."""
    now = _current(spark, data_dir)
    return documents.order_documents(now["orders"], now["customers"], now["items"], now["products"])


CUSTOMER_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM ({CLEANED_ORDERS_SQL}) o WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT f.cohort, date_diff('month', f.cohort, m.month) AS months_later, count(*) AS customers,
       any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retained
FROM months m JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort GROUP BY 1, 2
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers order again, by the month of their first order."""
    return cohorts.customer_retention(state.cleaned_orders(load(spark, data_dir, "orders_raw")))


SALES_CUBE_SQL = f"""
WITH sales AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, c.city, p.category, o.status,
         o.id, o.customer_id, i.quantity, i.quantity * i.price_cents AS cents
  FROM ({CURRENT_ORDER_ITEMS_SQL}) i JOIN ({CLEANED_ORDERS_SQL}) o ON o.id = i.order_id
  LEFT JOIN ({CLEANED_CUSTOMERS_SQL}) c ON c.id = o.customer_id
  LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON p.id = i.product_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(status) = 0 THEN 'status' END),
       month, city, category, status, count(DISTINCT id), count(DISTINCT customer_id),
       CAST(sum(quantity) AS BIGINT), CAST(sum(cents) AS DOUBLE) / 100.0
FROM sales GROUP BY CUBE (month, city, category, status)
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, city, category and status with every subtotal."""
    now = _current(spark, data_dir)
    return cohorts.sales_cube(now["orders"], now["customers"], now["items"], now["products"])


def daily_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's reported orders and revenue changed as late changes landed."""
    return cohorts.daily_revenue_revisions(load(spark, data_dir, "orders_raw"))


def forecast_daily_revenue(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Daily revenue of the next four weeks, with past forecasts beside what came in."""
    daily = metrics.daily_revenue(state.cleaned_orders(load(spark, data_dir, "orders_raw")))
    # One row per day; read several times.
    return cohorts.forecast_daily_revenue(store(daily, "daily-revenue"), as_of)


def forecast_customer_revenue(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Revenue expected of each customer in the next 90 days, with a past forecast."""
    orders = store(state.cleaned_orders(load(spark, data_dir, "orders_raw")), "current-orders")
    return cohorts.forecast_customer_revenue(orders, as_of)
