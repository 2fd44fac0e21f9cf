"""Feed, monitor and quality jobs against DuckDB statements or a plain-Python
model of the feed."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck

from tidemark.operators import quality
from tidemark.plans import monitoring as mon

CASES = [
    (mon.landing_lag, mon.LANDING_LAG_SQL),
    (mon.commit_count, mon.COMMIT_COUNT_SQL),
    (mon.change_volume_by_day, mon.CHANGE_VOLUME_BY_DAY_SQL),
    (mon.replay_duplicates_report, mon.REPLAY_DUPLICATES_REPORT_SQL),
    (mon.source_freshness, mon.SOURCE_FRESHNESS_SQL),
    (mon.check_not_null, mon.CHECK_NOT_NULL_SQL),
    (mon.check_unique, mon.CHECK_UNIQUE_SQL),
    (mon.check_relationships, mon.CHECK_RELATIONSHIPS_SQL),
    (mon.check_source_constraints, mon.CHECK_SOURCE_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir).collect(), duck(sql, data_dir))


def test_quality_checks_fail_on_dirty_data(spark, odd_dir):
    nulls = {(r["table"], r["column"]): r["failures"] for r in mon.check_not_null(spark, odd_dir).collect()}
    assert nulls[("orders", "id")] == 1 and nulls[("daily_revenue", "date")] == 1
    assert mon.check_relationships(spark, odd_dir).count() > 0
    rules = {r["rule"]: r["violations"] for r in mon.check_source_constraints(spark, odd_dir).collect()}
    assert len(rules) == 21 and rules["pk_not_null_orders"] == 1


def test_unique_check_finds_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    rows = quality.repeated_values(df, "t", "id").collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [("1", 2)]


def _model_feed(data_dir):
    events = []
    for m in pq.read_table(f"{data_dir}/change_messages.parquet").to_pylist():
        if m["value"] is None:
            continue
        try:
            obj = json.loads(m["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        received = int(m["timestamp"].timestamp() * 1000)
        src = obj.get("__source_ts_ms")
        data = json.dumps({k: v for k, v in obj.items() if not k.startswith("__")}, sort_keys=True)
        events.append((m["topic"].rsplit(".", 1)[-1], obj.get("__op"), m["topic"], m["partition"],
                       m["offset"], src, received, None if src is None else received - src, data))
    return events


def _with_parsed_data(rows):
    return [tuple(r[:-1]) + (json.dumps(json.loads(r[-1]), sort_keys=True),) for r in rows]


def _key(e):
    return (e[6], e[2], e[3], e[4])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_event_feed_matches_model(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = _with_parsed_data(mon.event_feed(spark, data_dir).collect())
    expected = _model_feed(data_dir)
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_feed_views_match_model(spark, odd_dir):
    events = sorted(_model_feed(odd_dir), key=_key)
    recent = _with_parsed_data(mon.recent_events(spark, odd_dir, n=50).collect())
    assert [_key(e) for e in recent] == [_key(e) for e in events[::-1][:50]]
    since = mon.events_since(spark, odd_dir).collect()
    assert [_key(e) for e in since] == [_key(e) for e in events if _key(e) > mon.CURSOR]
    updates = mon.filter_events(spark, odd_dir, "UPDATE").collect()
    assert len(updates) == sum(1 for e in events if e[1] == "u")
    inserts = mon.filter_events(spark, odd_dir, "INSERT").collect()
    assert len(inserts) == sum(1 for e in events if e[1] == "c")
    counters = mon.event_counters(spark, odd_dir).first()
    day = mon.MONITOR_AS_OF.date()
    today = sum(1 for e in events
                if dt.datetime.fromtimestamp(e[6] / 1000, dt.timezone.utc).date() == day)
    assert (counters["events_total"], counters["events_today"]) == (len(events), today)
    assert (counters["last_event_ms"], counters["last_latency_ms"]) == (events[-1][6], events[-1][7])


def test_latency_percentiles_within_rank_tolerance(spark, odd_dir):
    groups = {}
    for e in _model_feed(odd_dir):
        day = dt.datetime.fromtimestamp(e[6] / 1000, dt.timezone.utc).date()
        groups.setdefault((e[0], day), []).append(e[7])
    for r in mon.feed_latency_percentiles(spark, odd_dir).collect():
        lat = sorted(x for x in groups[(r["table"], r["day"])] if x is not None)
        assert r["events"] == len(groups[(r["table"], r["day"])]) and r["with_latency"] == len(lat)
        for p, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            if not lat:
                assert got is None
                continue
            exact = math.ceil(p * len(lat))
            ranks = [i + 1 for i, x in enumerate(lat) if x == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(0.01 * len(lat), 0) + 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_change_report_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(mon.late_change_report(spark, data_dir).collect(),
                     duck(mon.LATE_CHANGE_REPORT_SQL, data_dir))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_key_skew_report_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = mon.key_skew_report(spark, data_dir).collect()
    assert_same_rows(got, duck(mon.KEY_SKEW_REPORT_SQL, data_dir))
    hot = {(r["table"], r["column"], r["rank"]): r["key"] for r in got}
    assert hot[("orders_raw", "customer_id", 1)] == "7"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_total_mismatches_match_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = mon.order_total_mismatches(spark, data_dir).collect()
    assert_same_rows(got, duck(mon.ORDER_TOTAL_MISMATCHES_SQL, data_dir))


def test_damaged_tables_add_nothing(spark, sf_small, tmp_path):
    for name in ("customers_raw", "order_items_raw", "change_messages"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    # Made-up damage: the file ends after its first bytes; orders_raw is missing.
    (tmp_path / "products_raw.parquet").write_bytes(b"PAR1 not a table")
    whole = sum(
        len(set(pq.read_table(f"{sf_small}/{t}.parquet")["_ingested_at"].to_pylist()))
        for t in ("customers_raw", "order_items_raw")
    )
    assert mon.commit_count(spark, str(tmp_path)).first()["commits"] == whole
    stats = mon.health_stats(spark, str(tmp_path)).first()
    assert stats["commit_count"] == whole and stats["lag_ms"] is None


def test_each_log_is_ranked_once_for_checks(spark, sf_small):
    for job in (mon.check_source_constraints, mon.check_not_null, mon.check_unique):
        assert "row_number" not in job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
