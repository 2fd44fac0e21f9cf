"""The layered batch build: cleaned tables, metric tables and their checks.

One run rebuilds, in a fixed order, the two cleaned tables (orders, customers)
and the five metric tables from the raw layer, replacing each table in full,
then runs the fourteen declared checks over what was written. Each metric is
computed from the *written* cleaned tables, so the expensive ranking runs once
per table and every later step starts from stored data. A model that fails
marks everything downstream of it as skipped; a failing check makes the run an
error. The report has one row per step plus a final ``run`` row.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import metrics, quality, state
from tidemark.plans.common import load
from tidemark.session import new_run_dir
from tidemark.sources.tables import materialize

_log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("seq", T.IntegerType()),
    ]
)

# Models in build order with the models they read.
MODELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("orders", ()),
    ("customers", ()),
    ("daily_revenue", ("orders",)),
    ("customer_ltv", ("customers", "orders")),
    ("order_funnel", ("orders",)),
    ("revenue_by_city", ("orders", "customers")),
    ("top_products", ()),
)

# Declared checks: (test, table, column); relationships refer orders to customers.
CHECKS: tuple[tuple[str, str, str], ...] = (
    ("not_null", "orders", "id"),
    ("unique", "orders", "id"),
    ("not_null", "customers", "id"),
    ("unique", "customers", "id"),
    ("relationships", "orders", "customer_id"),
    ("not_null", "daily_revenue", "date"),
    ("unique", "daily_revenue", "date"),
    ("not_null", "customer_ltv", "id"),
    ("not_null", "order_funnel", "status"),
    ("unique", "order_funnel", "status"),
    ("not_null", "revenue_by_city", "city"),
    ("unique", "revenue_by_city", "city"),
    ("not_null", "top_products", "product_id"),
    ("unique", "top_products", "product_id"),
)


@dataclass
class BuildResult:
    target: str
    report: DataFrame
    """step, kind, status, failures, execution_time, started_at, finished_at"""

    def summary(self) -> DataFrame:
        """The report in step order: models, tests, then the run row."""
        return self.report.orderBy("seq").select(
            "step", "kind", "status", "failures", "execution_time"
        )


def model_frame(name: str, spark: SparkSession, data_dir: str, built: dict[str, DataFrame]) -> DataFrame:
    if name == "orders":
        return state.cleaned_orders(load(spark, data_dir, "orders_raw"))
    if name == "customers":
        return state.cleaned_customers(load(spark, data_dir, "customers_raw"))
    if name == "daily_revenue":
        return metrics.daily_revenue(built["orders"])
    if name == "customer_ltv":
        return metrics.customer_ltv(built["customers"], built["orders"])
    if name == "order_funnel":
        return metrics.order_funnel(built["orders"])
    if name == "revenue_by_city":
        return metrics.revenue_by_city(built["orders"], built["customers"])
    if name == "top_products":
        items = state.current_order_items(load(spark, data_dir, "order_items_raw"))
        products = state.current_products(load(spark, data_dir, "products_raw"))
        return metrics.top_products(items, products)
    raise KeyError(name)


def _check_frame(test: str, table: str, column: str, built: dict[str, DataFrame]) -> DataFrame:
    df = built[table]
    if test == "not_null":
        failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    elif test == "unique":
        failures = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .count()
            .where("count > 1")
            .agg(F.count(F.lit(1)).alias("failures"))
        )
    else:
        failures = quality.orphan_count(df, column, built["customers"], "id").select(
            F.col("violations").alias("failures")
        )
    return failures.select(F.lit(f"{test}_{table}_{column}").alias("step"), "failures")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _waves() -> list[list[tuple[str, tuple[str, ...]]]]:
    """Models grouped so that each group depends only on earlier groups."""
    done: set[str] = set()
    waves = []
    pending = list(MODELS)
    while pending:
        wave = [m for m in pending if all(i in done for i in m[1])]
        waves.append(wave)
        done.update(name for name, _ in wave)
        pending = [m for m in pending if m not in wave]
    return waves


def run_build(spark: SparkSession, data_dir: str, target: str | None = None) -> BuildResult:
    """Rebuild the cleaned and metric tables under ``target`` and check them."""
    target = target or new_run_dir(spark, "layers")
    started = _utc_now()
    t0 = time.monotonic()
    rows: list[tuple] = []
    built: dict[str, DataFrame] = {}
    failed: set[str] = set()
    results: dict[str, tuple] = {}

    def run_model(name: str, inputs: tuple[str, ...]) -> tuple:
        step_start = _utc_now()
        t = time.monotonic()
        if any(i in failed for i in inputs):
            return "skipped", None, time.monotonic() - t, step_start, _utc_now()
        try:
            frame = materialize(model_frame(name, spark, data_dir, built), f"{target}/{name}")
            return "success", frame, time.monotonic() - t, step_start, _utc_now()
        except Exception:
            _log.exception("model %s failed; models that read it are skipped", name)
            return "error", None, time.monotonic() - t, step_start, _utc_now()

    # Models of one wave read only earlier waves, so their jobs run side by side.
    for wave in _waves():
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            futures = {name: pool.submit(run_model, name, inputs) for name, inputs in wave}
        for name, _ in wave:
            status, frame, seconds, step_start, step_end = futures[name].result()
            if frame is not None:
                built[name] = frame
            else:
                failed.add(name)
            results[name] = (name, "model", status, None, seconds, step_start, step_end)
    rows.extend(results[name] for name, _ in MODELS)

    def run_check(check: tuple[str, str, str]) -> tuple[int, float, dt.datetime, dt.datetime]:
        begun, t = _utc_now(), time.monotonic()
        failures = _check_frame(*check, built).first()["failures"]
        return failures, time.monotonic() - t, begun, _utc_now()

    runnable = [c for c in CHECKS if c[1] in built and (c[0] != "relationships" or "customers" in built)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        outcomes = dict(zip(runnable, pool.map(run_check, runnable), strict=True))
    for check in CHECKS:
        step = "_".join(check)
        if check in outcomes:
            failures, seconds, begun, ended = outcomes[check]
            rows.append((step, "test", "fail" if failures else "pass", failures, seconds, begun, ended))
        else:
            now = _utc_now()
            rows.append((step, "test", "skipped", None, 0.0, now, now))

    bad = any(r[2] in ("error", "fail", "skipped") for r in rows)
    finished = _utc_now()
    rows.append(
        ("run", "run", "error" if bad else "success", None, time.monotonic() - t0, started, finished)
    )
    report = spark.createDataFrame(
        [row + (seq,) for seq, row in enumerate(rows)], REPORT_SCHEMA
    )
    return BuildResult(target, materialize(report.coalesce(1), f"{target}/_report"))


def build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layered build into a fresh folder and return its step report."""
    return run_build(spark, data_dir).summary()
