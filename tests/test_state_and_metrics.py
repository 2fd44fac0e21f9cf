"""Current state and metric tables against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from helpers import assert_same_rows, duck

from tidemark.plans import current_state as cs
from tidemark.plans import metric_tables as mt

CASES = [
    (cs.cleaned_orders, cs.CLEANED_ORDERS_SQL, False),
    (cs.cleaned_orders_apply_deletes, cs.CLEANED_ORDERS_APPLY_DELETES_SQL, False),
    (cs.cleaned_customers, cs.CLEANED_CUSTOMERS_SQL, False),
    (cs.cleaned_customers_apply_deletes, cs.CLEANED_CUSTOMERS_APPLY_DELETES_SQL, False),
    (cs.current_products, cs.CURRENT_PRODUCTS_SQL, False),
    (cs.current_order_items, cs.CURRENT_ORDER_ITEMS_SQL, False),
    (cs.changes_after_high_water, cs.CHANGES_AFTER_HIGH_WATER_SQL, False),
    (cs.merge_order_changes, cs.MERGE_ORDER_CHANGES_SQL, False),
    (mt.daily_revenue, mt.DAILY_REVENUE_SQL, True),
    (mt.daily_revenue_apply_deletes, mt.DAILY_REVENUE_APPLY_DELETES_SQL, True),
    (mt.customer_ltv, mt.CUSTOMER_LTV_SQL, True),
    (mt.order_funnel, mt.ORDER_FUNNEL_SQL, True),
    (mt.revenue_by_city, mt.REVENUE_BY_CITY_SQL, True),
    (mt.top_products, mt.TOP_PRODUCTS_SQL, True),
    (mt.latest_daily_revenue, mt.LATEST_DAILY_REVENUE_SQL, True),
    (mt.top_customers, mt.TOP_CUSTOMERS_SQL, True),
    (mt.best_selling_products, mt.BEST_SELLING_PRODUCTS_SQL, True),
    (mt.top_cities, mt.TOP_CITIES_SQL, True),
    (mt.deletion_impact, mt.DELETION_IMPACT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir).collect(), duck(sql, data_dir), ordered=ordered)


def test_approx_daily_buyers_within_tolerance(spark, odd_dir):
    approx = {r["date"]: (r["order_count"], r["buyers_approx"]) for r in
              mt.approx_daily_buyers(spark, odd_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(mt.EXACT_DAILY_BUYERS_SQL, odd_dir)}
    assert approx.keys() == exact.keys()
    for day, (orders, buyers) in exact.items():
        assert approx[day][0] == orders
        assert abs(approx[day][1] - buyers) <= max(1, 0.05 * buyers)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stage_durations_match_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(mt.stage_durations(spark, data_dir).collect(),
                     duck(mt.STAGE_DURATIONS_SQL, data_dir), ordered=True)


def test_status_spans_skip_repeated_status(spark):
    import datetime as dt

    from tidemark.operators import state

    def at(minute):
        return dt.datetime(2026, 1, 1, 0, minute)

    # Made-up changes of one order: a replay, an edit that keeps the status,
    # a status change, and a delete that does not count.
    rows = [(1, "pending", 10, "c", at(0)), (1, "pending", 10, "c", at(0)), (1, "pending", 11, "u", at(5)),
            (1, "shipped", 12, "u", at(9)), (1, None, 13, "d", at(12))]
    raw = spark.createDataFrame(
        rows, "id long, status string, _source_lsn long, _op string, _source_ts timestamp_ntz"
    ).withColumn("_event_ts", F.col("_source_ts"))
    spans = state.status_spans(raw).orderBy("entered_at").collect()
    assert [(r["status"], r["entered_at"], r["left_at"]) for r in spans] == [
        ("pending", at(0), at(9)), ("shipped", at(9), None)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_city_at_order_time_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(mt.revenue_by_city_at_order_time(spark, data_dir).collect(),
                     duck(mt.REVENUE_BY_CITY_AT_ORDER_TIME_SQL, data_dir), ordered=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_city_history_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(cs.customer_city_history(spark, data_dir).collect(),
                     duck(cs.CUSTOMER_CITY_HISTORY_SQL, data_dir))
