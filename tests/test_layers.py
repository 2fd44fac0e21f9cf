"""The dashboard as one result, and SQL over all layers by table name."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidemark.plans import explorer, live_views, metric_tables
from tidemark.sources.tables import create_raw_tables


def test_dashboard_parts_equal_their_views(spark, sf_mid):
    board = live_views.live_dashboard(spark, sf_mid)
    rows = board.collect()
    assert len({(r["part"], r["label"]) for r in rows}) == len(rows)
    by_status = [(r["label"], r["orders"], r["value"]) for r in rows if r["part"] == "by_status"]
    assert_same_rows(by_status, live_views.live_by_status(spark, sf_mid).collect())
    kpis = live_views.live_kpis(spark, sf_mid).first().asDict()
    shown = {r["label"]: r["value"] for r in rows if r["part"] == "kpis"}
    assert all(shown[k] == pytest.approx(v) for k, v in kpis.items() if k != "period")


def test_sql_finds_tables_with_and_without_schema(spark, sf_small):
    revenue = metric_tables.daily_revenue(spark, sf_small).collect()
    for table in ("daily_revenue", "shop.daily_revenue"):
        assert_same_rows(explorer.run_sql(spark, sf_small, f"SELECT * FROM {table}").collect(), revenue)
    cities = explorer.run_sql(spark, sf_small)
    assert cities.columns == ["city", "revenue_usd", "customers", "changes"] and cities.count() > 1


def test_sql_leaves_registered_raw_tables_alone(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(explorer, "SCHEMA", "shop_landed")
    create_raw_tables(spark, "shop_landed", str(tmp_path))
    assert explorer.run_sql(spark, sf_small, "SELECT * FROM orders_raw").count() == 0
    assert explorer.run_sql(spark, sf_small, "SELECT * FROM orders").count() > 0
