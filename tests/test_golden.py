"""A hand-checked change log with expected results under both delete policies."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import metrics, state
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

TS = dt.datetime(2024, 3, 1)


def _raw(spark, spec, rows, fields):
    """Raw rows with the named source fields; other columns take constants."""
    full = []
    for r in rows:
        values = dict(zip(fields, r))
        row = []
        for name in spec.raw_schema().fieldNames():
            if name in values:
                row.append(values[name])
            elif name in ("_event_ts", "_source_ts", "_ingested_at"):
                row.append(TS)
            elif name == "_deleted":
                row.append(values.get("_op") == "d")
            else:
                row.append(None)
        full.append(tuple(row))
    return spark.createDataFrame(full, spec.raw_schema())


@pytest.fixture()
def logs(spark):
    # A small change log made up for the test, with replays, deletes, a NULL
    # LSN, a NULL operation and an orphan order.
    d = dt.datetime
    order_fields = ["id", "customer_id", "status", "total_cents", "created_at", "_op", "_source_lsn"]
    orders = _raw(spark, ORDERS, [
        (1, 1, "pending", 51000, d(2024, 3, 30, 10), "c", 200),
        (1, 1, "delivered", 51000, d(2024, 3, 30, 10), "u", 300),
        (1, 1, "delivered", 51000, d(2024, 3, 30, 10), "u", 300),
        (2, 2, "pending", 2000, d(2024, 3, 31), "c", 220),
        (2, None, None, None, None, "d", 320),
        (3, 2, "shipped", 100000, d(2024, 3, 24, 12), "c", 230),
        (4, 3, "delivered", 3000, d(2024, 3, 24, 11, 59, 59), "c", 240),
        (5, 9, "processing", 1000, d(2024, 2, 15, 8), "c", 260),
        (6, 1, "pending", 1200, d(2024, 3, 31, 9), "c", 270),
        (6, 1, "shipped", 1200, d(2024, 3, 31, 9), "u", None),
        (7, 1, "delivered", 500, d(2024, 3, 31, 10), None, 280),
    ], order_fields)
    customers = _raw(spark, CUSTOMERS, [
        (1, "Pune", "r", 100), (1, "Delhi", "u", 210), (2, "Mumbai", "r", 100),
        (3, None, "r", 100), (4, "Pune", "c", 150), (4, None, "d", 400),
    ], ["id", "city", "_op", "_source_lsn"])
    products = _raw(spark, PRODUCTS, [
        (1, "Phone", "r", 100), (2, "Shirt", "r", 100), (2, "Tee", "u", 250), (3, "Book", "r", 100),
    ], ["id", "name", "_op", "_source_lsn"])
    items = _raw(spark, ORDER_ITEMS, [
        (1, 1, 1, 1, 50000, "c", 201), (2, 1, 2, 1, 1000, "c", 202), (3, 2, 2, 2, 1000, "c", 221),
        (3, None, None, None, None, "d", 319), (4, 3, 1, 2, 50000, "c", 231), (5, 4, 2, 3, 1000, "c", 241),
        (6, 5, 2, 1, 1000, "c", 261), (7, 6, 2, 1, 1200, "c", 271),
    ], ["id", "order_id", "product_id", "quantity", "price_cents", "_op", "_source_lsn"])
    return orders, customers, products, items


@pytest.mark.parametrize("deletes,order_ids,customer_ids", [
    ("ignore", [1, 2, 3, 4, 5, 6], [1, 2, 3, 4]),
    ("apply", [1, 3, 4, 5, 6], [1, 2, 3]),
])
def test_current_state(logs, deletes, order_ids, customer_ids):
    orders, customers, _, _ = logs
    got = state.cleaned_orders(orders, deletes=deletes).orderBy("id").collect()
    assert [r["id"] for r in got] == order_ids
    assert {r["id"]: r["status"] for r in got}[1] == "delivered"
    assert {r["id"]: r["status"] for r in got}[6] == "pending"
    assert sorted(r["id"] for r in state.cleaned_customers(customers, deletes=deletes).collect()) == customer_ids


@pytest.mark.parametrize("deletes,expected", [
    ("ignore", {dt.date(2024, 3, 31): (2, 32.0), dt.date(2024, 3, 30): (1, 510.0),
                dt.date(2024, 3, 24): (2, 1030.0), dt.date(2024, 2, 15): (1, 10.0)}),
    ("apply", {dt.date(2024, 3, 31): (1, 12.0), dt.date(2024, 3, 30): (1, 510.0),
               dt.date(2024, 3, 24): (2, 1030.0), dt.date(2024, 2, 15): (1, 10.0)}),
])
def test_daily_revenue(logs, deletes, expected):
    rows = metrics.daily_revenue(state.cleaned_orders(logs[0], deletes=deletes)).collect()
    assert {r["date"]: (r["order_count"], r["revenue_usd"]) for r in rows} == expected
    assert [r["date"] for r in rows] == sorted(expected, reverse=True)


def test_lifetime_value_funnel_and_cities(logs):
    orders, customers, _, _ = logs
    o = state.cleaned_orders(orders)
    c = state.cleaned_customers(customers)
    ltv = {r["id"]: (r["total_orders"], r["lifetime_value_usd"]) for r in metrics.customer_ltv(c, o).collect()}
    assert ltv == {1: (1, 510.0), 3: (1, 30.0)}
    funnel = [(r["status"], r["order_count"], r["revenue_usd"]) for r in metrics.order_funnel(o).collect()]
    assert funnel == [("pending", 2, 32.0), ("processing", 1, 10.0), ("shipped", 1, 1000.0),
                      ("delivered", 2, 540.0)]
    cities = [(r["city"], r["orders"], r["revenue_usd"]) for r in metrics.revenue_by_city(o, c).collect()]
    assert cities == [("Mumbai", 2, 1020.0), ("Delhi", 2, 522.0)]
    applied = metrics.revenue_by_city(state.cleaned_orders(orders, "apply"), state.cleaned_customers(customers, "apply"))
    assert [(r["city"], r["orders"], r["revenue_usd"]) for r in applied.collect()] == [
        ("Mumbai", 1, 1000.0), ("Delhi", 2, 522.0)]


@pytest.mark.parametrize("deletes,expected", [
    ("ignore", [("Phone", 3, 1500.0), ("Tee", 8, 82.0)]),
    ("apply", [("Phone", 3, 1500.0), ("Tee", 6, 62.0)]),
])
def test_top_products(logs, deletes, expected):
    _, _, products, items = logs
    rows = metrics.top_products(state.current_order_items(items, deletes), state.current_products(products, deletes))
    assert [(r["product_name"], r["units_sold"], r["revenue_usd"]) for r in rows.collect()] == expected


def test_replays_and_reordering_never_change_state(spark, logs):
    orders = logs[0]
    shuffled = orders.unionByName(orders).orderBy("_source_lsn", ascending=False).repartition(3)
    a = sorted(map(tuple, state.cleaned_orders(orders).collect()))
    b = sorted(map(tuple, state.cleaned_orders(shuffled).collect()))
    assert a == b
