"""Live-dashboard views against their DuckDB statements, plus edge cases on
small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck
from tidemark.plans import live_views as lv

CASES = [
    (lv.tag_period, lv.TAG_PERIOD_SQL, False),
    (lv.live_kpis, lv.LIVE_KPIS_SQL, False),
    (lv.period_deltas, lv.PERIOD_DELTAS_SQL, False),
    (lv.realized_share, lv.REALIZED_SHARE_SQL, False),
    (lv.active_customers, lv.ACTIVE_CUSTOMERS_SQL, False),
    (lv.live_by_status, lv.LIVE_BY_STATUS_SQL, False),
    (lv.live_revenue_by_day, lv.LIVE_REVENUE_BY_DAY_SQL, True),
    (lv.status_mix, lv.STATUS_MIX_SQL, True),
    (lv.conversion_funnel, lv.CONVERSION_FUNNEL_SQL, True),
    (lv.recent_orders, lv.RECENT_ORDERS_SQL, True),
    (lv.drill_down, lv.DRILL_DOWN_SQL, True),
    (lv.export_revenue_by_day_csv, lv.EXPORT_REVENUE_BY_DAY_CSV_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir).collect(), duck(sql, data_dir), ordered=ordered)


def test_approx_live_buyers_within_tolerance(spark, odd_dir):
    got = lv.approx_live_buyers(spark, odd_dir).first()
    exact = duck(lv.EXACT_LIVE_BUYERS_SQL, odd_dir)[0]
    for estimate, count in zip(got, exact):
        assert abs(estimate - count) <= max(1, 0.05 * count)


ORDER_SCHEMA = "id bigint, customer_id bigint, status string, total_cents bigint, created_at timestamp_ntz"
AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)


@pytest.fixture()
def orders(spark):
    rows = [
        (1, 1, "delivered", 51000, dt.datetime(2024, 3, 30, 10)),
        (2, 2, "pending", 2000, dt.datetime(2024, 3, 31, 0)),
        (3, 2, "shipped", 100000, dt.datetime(2024, 3, 24, 12)),
        (4, 3, "delivered", 3000, dt.datetime(2024, 3, 24, 11, 59, 59)),
        (5, 9, "processing", 1000, dt.datetime(2024, 2, 15, 8)),
        (6, 1, "pending", 1200, dt.datetime(2024, 3, 31, 9)),
        (7, None, "Shipped", None, None),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)
