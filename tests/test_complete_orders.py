"""Orders released once with all their lines, against SQL and over restarts."""

from __future__ import annotations

from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from tidemark.plans import streams
from tidemark.plans.common import load
from tidemark.sources.messages import table_stream
from tidemark.sources.tables import table_path
from tidemark.specs import ORDER_ITEMS, ORDERS
from tidemark.streaming import complete_orders

def with_plain_lines(rows):
    return [(*row[:5], [tuple(line.values() if isinstance(line, dict) else line) for line in row[5]]) for row in rows]


def assert_released(released, data_dir):
    expected = with_plain_lines(duck(streams.COMPLETE_ORDERS_SQL, data_dir))
    assert len(expected) > 100
    assert_same_rows(with_plain_lines(released.collect()), expected)


def test_released_orders_match_sql(spark, sf_small):
    assert_released(streams.complete_orders_stream(spark, sf_small), sf_small)


def test_batches_restarts_and_replays_change_nothing(spark, sf_small, tmp_path):
    tables = {"orders_raw": ORDERS, "order_items_raw": ORDER_ITEMS}
    logs = {name: load(spark, sf_small, name).select(spec.raw_schema().fieldNames()) for name, spec in tables.items()}
    cuts = ["2026-02-01", "2026-09-01", "2100-01-01"]
    for start, stop in zip(["1900-01-01", *cuts], [*cuts, None], strict=True):
        for name, log in logs.items():
            # The last part replays a whole log under later commit times.
            late = log.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("interval 9 years"))
            landed = F.col("_ingested_at")
            part = late if stop is None else log.where((landed >= start) & (landed < stop))
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        changes = [table_stream(spark, str(tmp_path / name), spec.raw_schema()) for name, spec in tables.items()]
        complete_orders.start_releases(
            *changes, str(tmp_path / "released"), str(tmp_path / "checkpoint"), {"availableNow": True}
        ).awaitTermination()
    assert_released(spark.read.parquet(str(tmp_path / "released")), sf_small)


def test_orders_share_entries_of_the_state(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(complete_orders, "BUCKETS", 20, raising=False)
    tables = {"orders_raw": ORDERS, "order_items_raw": ORDER_ITEMS}
    changes = [table_stream(spark, table_path(sf_small, name), spec.raw_schema()) for name, spec in tables.items()]
    query = complete_orders.start_releases(
        *changes, str(tmp_path / "released"), str(tmp_path / "checkpoint"), {"availableNow": True}
    )
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 20
    assert_released(spark.read.parquet(str(tmp_path / "released")), sf_small)
