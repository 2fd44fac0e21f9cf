"""Plan shape: work stays in the JVM, the state ranking trims rows before its
shuffle, and joins against hot keys see pre-aggregated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from tidemark.plans import current_state, decoding, live_views, metric_tables, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    current_state.cleaned_orders, metric_tables.daily_revenue, metric_tables.customer_ltv,
    metric_tables.top_products, live_views.live_kpis, decoding.split_dead_letters,
    decoding.decode_order_messages, monitoring.event_feed, monitoring.check_source_constraints,
])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_state_ranking_trims_before_shuffle(spark, sf_small):
    plan = current_state.cleaned_orders(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_key_joins_see_aggregated_rows(spark, sf_small):
    plan = metric_tables.customer_ltv(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_column_pruning_reaches_scan(spark, sf_small):
    plan = _plan(current_state.cleaned_orders(spark, sf_small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "updated_at" not in schema and "_ingested_at" not in schema


def test_city_revenue_aggregates_before_its_join(spark, sf_small):
    plan = metric_tables.revenue_by_city(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_relationship_check_joins_only_orphan_keys(spark, sf_small):
    plan = monitoring.check_relationships(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan
    semi_at = plan.index("LeftSemi")
    assert "Aggregate [_ref" in plan[semi_at:] or "Aggregate [customer_id" in plan[semi_at:]
