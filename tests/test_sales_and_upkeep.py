"""Sales and log-care jobs against equivalent SQL and brute force, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from tidemark.operators import baskets, cohorts, lookup, metrics, state
from tidemark.plans import current_state, metric_tables, sales
from tidemark.plans.common import store


def test_cube_keeps_no_subtotals_per_customer(spark, data_root):
    """Their number is a multiple of the orders, and a hash table of them fills a task's memory."""
    plan = sales.sales_cube(spark, str(data_root / "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.partition("Aggregate [")[2].partition("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert any("grouped_by" in keys for keys in grouped) and any("customer_id" in keys for keys in grouped)
    assert not any("grouped_by" in keys and "customer_id" in keys for keys in grouped)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_documents_match_sql(spark, data_root, folder):
    rows = [(*r[:-1], [tuple(line) for line in r["lines"]]) for r in sales.order_documents(spark, str(data_root / folder)).collect()]
    expected = duck(sales.ORDER_DOCUMENTS_SQL, str(data_root / folder))
    assert_same_rows(rows, [(*r[:-1], [tuple(line.values()) for line in r[-1]]) for r in expected])
    assert folder != "odd" or any(not r[-1] for r in rows)


def test_large_orders_are_paired_in_many_rows(spark):
    # Made-up orders: one with 300 products among small ones, in blocks of 16.
    pick = random.Random(1)
    orders = {0: range(300)} | {i: pick.sample(range(40), pick.randint(1, 5)) for i in range(1, 60)}
    rows = [(o, p) for o, products in orders.items() for p in products] * 2 + [(None, 1), (5, None)]
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    found = {(r["product_a"], r["product_b"]): r for r in baskets.products_bought_together(items, store, block=16).collect()}
    sets = [set(p) for p in orders.values()]
    assert len(found) == 300 * 299 // 2
    for (a, b), r in found.items():
        both, one, other = (sum(s >= need for s in sets) for need in ({a, b}, {a}, {b}))
        assert a < b and (r["orders"], r["orders_a"], r["orders_b"]) == (both, one, other)
        assert r["lift"] == pytest.approx(both * len(sets) / one / other)


def test_lookup_joins_hot_and_null_keys(spark):
    keys = [7] * 3000 + [None] * 500 + list(range(1500)) + [-1]
    rows = spark.createDataFrame(list(enumerate(keys)), "n long, key long")
    table = spark.range(1500).select(F.col("id").alias("own"), (F.col("id") * 2).alias("double"))
    assert lookup.hot_keys(rows, "key") == [7]
    found = {r["n"]: r["double"] for r in lookup.lookup(rows, "key", table, "own").collect()}
    assert found == {n: 2 * k if k is not None and k >= 0 else None for n, k in enumerate(keys)}


def test_revisions_equal_a_report_per_landing_day(spark, odd_dir):
    found = sales.daily_revenue_revisions(spark, odd_dir).collect()
    raw = spark.read.parquet(f"{odd_dir}/orders_raw.parquet")
    by_day = {}
    for r in found:
        by_day.setdefault(r["landed_on"], {})[r["date"]] = (r["order_count"], r["revenue_usd"])
        assert r["days_after"] == (None if r["date"] is None else (r["landed_on"] - r["date"]).days)
    days = sorted(by_day)
    checked = {*days[:3], *days[100:400:60], days[-1]}
    report = {}
    for day in days:
        changed = {d: v for d, v in by_day[day].items() if report.get(d, (0, None)) == v}
        assert not changed  # every row reports something new
        report |= by_day[day]
        if day in checked:
            upto = raw.where(F.to_date("_ingested_at") <= F.lit(day))
            full = {r["date"]: (r["order_count"], r["revenue_usd"]) for r in metrics.daily_revenue(state.cleaned_orders(upto)).collect()}
            assert {d: v for d, v in report.items() if v[0]} == full


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_revenue_forecast_beats_repeating_the_last_week(spark, data_root, folder):
    rows = sorted(sales.forecast_daily_revenue(spark, str(data_root / folder)).collect())
    assert len(rows) == 196 and all(r["forecast_usd"] is not None for r in rows)
    assert [r["revenue_usd"] is None for r in rows] == [False] * 168 + [True] * 28
    daily = {r["date"]: r["revenue_usd"] or 0 for r in metric_tables.daily_revenue(spark, str(data_root / folder)).collect()}
    own = plain = 0.0
    for i, r in enumerate(rows[:168]):
        start = rows[i - i % 28]["date"]
        same_weekday = start - dt.timedelta(7 - i % 28 % 7)
        own += (r["forecast_usd"] - r["revenue_usd"]) ** 2
        plain += (daily.get(same_weekday, 0) - r["revenue_usd"]) ** 2
        assert r["revenue_usd"] == daily.get(r["date"], 0)
    assert own <= plain


def test_forecasts_never_see_their_own_days(spark):
    as_of = dt.date(2026, 6, 1)
    days = [(as_of - dt.timedelta(i), 100.0 + i % 7) for i in range(1, 400)]
    later = [(d, 10**6 if d >= as_of - dt.timedelta(28) else usd) for d, usd in days] + [(as_of + dt.timedelta(3), 9.0)]
    found = [
        {r["date"]: r["forecast_usd"] for r in cohorts.forecast_daily_revenue(
            spark.createDataFrame([(d, float(v)) for d, v in rows], "date date, revenue_usd double"), as_of).collect()}
        for rows in (days, later)
    ]
    assert all(found[0][d] == found[1][d] for d in found[0] if d < as_of)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_customer_forecast_is_as_good_as_the_plain_guess(spark, data_root, folder):
    data_dir = str(data_root / folder)
    found = {r["customer_id"]: r for r in sales.forecast_customer_revenue(spark, data_dir).collect()}
    end = dt.datetime(2027, 1, 1)
    start = end - dt.timedelta(90)
    orders = [r for r in current_state.cleaned_orders(spark, data_dir).collect()
              if r["customer_id"] is not None and r["created_at"] and r["created_at"] < end]
    assert set(found) == {r["customer_id"] for r in orders}
    before = [r for r in orders if start - dt.timedelta(360) <= r["created_at"] < start]
    value = sum(r["total_cents"] or 0 for r in before) / max(sum(r["total_cents"] is not None for r in before), 1) / 100
    known = {r["customer_id"] for r in orders if r["created_at"] < start}
    own = plain = 0.0
    for customer, r in found.items():
        came = sum(o["total_cents"] or 0 for o in orders if o["customer_id"] == customer and o["created_at"] >= start) / 100
        assert r["revenue_usd"] == pytest.approx(came) and r["forecast_usd"] >= 0
        assert (r["backtest_usd"] is None) == (customer not in known)
        if customer in known:
            own += (r["backtest_usd"] - came) ** 2
            plain += (sum(o["customer_id"] == customer for o in before) / 4 * value - came) ** 2
    assert own <= 1.05**2 * plain + 1e-6
