"""Table helpers: batch append, day-range pruning, CSV export, ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources import tables


def test_append_then_day_range_prunes_partitions(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    path = new_run_dir(spark, "append-test")
    tables.append_raw(raw.where(F.col("_source_ts") < "2026-01-01"), path)
    tables.append_raw(raw.where(F.col("_source_ts") >= "2026-01-01"), path)
    tables.append_raw(raw.where(F.lit(False)), path)
    stored = spark.read.parquet(path)
    assert stored.count() == raw.count()
    first, last = dt.date(2026, 2, 1), dt.date(2026, 2, 28)
    scan = tables.raw_day_range(stored, first, last)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_source_ts_day" in plan
    assert_same_rows(scan.drop("_source_ts_day").collect(),
                     tables.raw_day_range(raw, first, last).drop("_source_ts_day").collect())


def test_csv_export_reads_back(spark):
    df = spark.createDataFrame([("2026-01-01", 2, 10.5), ("2026-01-02", 1, None)],
                               "date string, orders bigint, revenue_usd double")
    path = tables.export_csv(df, new_run_dir(spark, "csv-test"))
    text = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert text.splitlines()[0] == "date,orders,revenue_usd"
    back = spark.read.schema(df.schema).option("header", True).csv(path)
    assert_same_rows(back.collect(), df.collect())


def test_run_sql_and_time_limit(spark, sf_mid):
    orders = spark.read.parquet(f"{sf_mid}/orders_raw.parquet")
    df = tables.run_sql(spark, "SELECT count(*) AS n FROM o WHERE _op = 'd'", {"o": orders})
    assert tables.collect_with_limit(df, 60)[0]["n"] == orders.where("_op = 'd'").count()
    slow = spark.range(0, 10**12).selectExpr("max(id % 7) AS m")
    started = time.monotonic()
    with pytest.raises(Exception, match="(?i)cancel|interrupt"):
        tables.collect_with_limit(slow, 1.0)
    assert time.monotonic() - started < 60
