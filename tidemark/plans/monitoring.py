"""Packaged feed, monitor and data-quality jobs, with DuckDB SQL where the
result can be stated in plain SQL."""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import drift, feed, metrics, monitor, quality, state
from tidemark.plans import metric_tables as mt
from tidemark.plans.common import load
from tidemark.plans.current_state import (
    CLEANED_CUSTOMERS_SQL,
    CLEANED_ORDERS_SQL,
    CURRENT_ORDER_ITEMS_SQL,
    CURRENT_PRODUCTS_SQL,
)
from tidemark.session import new_run_dir
from tidemark.sources.tables import materialize
from tidemark.specs import RAW_TABLES

_log = logging.getLogger(__name__)

# Default clock of the monitors: the last second of the captured span.
MONITOR_AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)
# Default feed cursor: the first position received on 2026-12-01 (UTC).
CURSOR = (int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp() * 1000), "", 0, 0)
FILTER_KIND = "UPDATE"

_AS_OF_SQL = f"TIMESTAMP '{MONITOR_AS_OF:%Y-%m-%d %H:%M:%S}'"


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in RAW_TABLES}


def _commit_times(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Distinct commit times of every raw table that can be read. Damaged files show
    only when they are read, so each table is read here, one short row per commit."""
    times = {}
    for name in RAW_TABLES:
        try:
            commits = load(spark, data_dir, name).select("_ingested_at").distinct()
            times[name] = materialize(commits, new_run_dir(spark, f"commits-{name}"))
        except (PySparkException, Py4JJavaError) as problem:
            _log.warning("table %s cannot be read: %s", name, type(problem).__name__)
    return times


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.event_feed(load(spark, data_dir, "change_messages"))


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages as feed events."""
    return _feed(spark, data_dir)


def recent_events(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The latest feed events, newest first."""
    return feed.recent_events(_feed(spark, data_dir), n)


def events_since(
    spark: SparkSession, data_dir: str, cursor: tuple[int, str, int, int] = CURSOR
) -> DataFrame:
    """Feed events after a client's cursor, oldest first."""
    messages = load(spark, data_dir, "change_messages").where(feed.received_since(cursor))
    return feed.events_since(feed.event_feed(messages), cursor)


def filter_events(spark: SparkSession, data_dir: str, kind: str = FILTER_KIND) -> DataFrame:
    """Feed events of one kind (INSERT, SNAPSHOT, UPDATE, DELETE or ALL)."""
    return feed.filter_events(_feed(spark, data_dir), kind)


def event_counters(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF
) -> DataFrame:
    """Feed counters: total, today, and the last event's time and latency."""
    return feed.event_counters(_feed(spark, data_dir), as_of)


def feed_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles of feed events per table and day."""
    return feed.feed_latency_percentiles(_feed(spark, data_dir))


LANDING_LAG_SQL = f"""
SELECT CAST(trunc(date_diff('microsecond', max(_source_ts), {_AS_OF_SQL}) / 1000.0) AS BIGINT) AS lag_ms
FROM orders_raw
"""


def landing_lag(spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF) -> DataFrame:
    """Milliseconds since the newest landed order change."""
    return monitor.landing_lag(load(spark, data_dir, "orders_raw"), as_of)


COMMIT_COUNT_SQL = "SELECT CAST(" + " + ".join(
    f"(SELECT count(DISTINCT _ingested_at) FROM {t})" for t in RAW_TABLES
) + " AS BIGINT) AS commits"


def commit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total append commits over the four raw tables; unreadable tables add nothing."""
    return monitor.commit_count(_commit_times(spark, data_dir))


CHANGE_VOLUME_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS raw_table, CAST(_source_ts AS DATE) AS day, _op AS op, count(*) AS changes, "
    f"count(*) FILTER (WHERE _deleted) AS deleted, count(DISTINCT id) AS distinct_keys "
    f"FROM {t} GROUP BY 2, 3"
    for t in RAW_TABLES
)


def change_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed changes per raw table, source day and operation."""
    return monitor.change_volume_by_day(_raw_tables(spark, data_dir))


REPLAY_DUPLICATES_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS raw_table, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ingested_at) FROM {t})) AS distinct_changes"
    for t in RAW_TABLES
)


def replay_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each raw table repeats changes already landed."""
    return monitor.replay_duplicates_report(_raw_tables(spark, data_dir))


SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", m AS max_loaded_at, a AS age_seconds,
        CASE WHEN a IS NULL OR a > 21600 THEN 'error' WHEN a > 3600 THEN 'warn' ELSE 'pass' END AS status
        FROM (SELECT max(_source_ts) AS m,
                     date_diff('microsecond', max(_source_ts), {_AS_OF_SQL}) / 1e6 AS a FROM {t})"""
    for t in RAW_TABLES
)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF
) -> DataFrame:
    """Age of each raw table's newest source commit against warn/error limits."""
    return monitor.source_freshness(_raw_tables(spark, data_dir), as_of)


def health_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = MONITOR_AS_OF,
    report: DataFrame | None = None,
) -> DataFrame:
    """One-row health summary over the same data and clock."""
    commits = _commit_times(spark, data_dir)
    if "orders_raw" in commits:
        orders = load(spark, data_dir, "orders_raw")
    else:
        orders = spark.createDataFrame([], "_source_ts timestamp_ntz")
    lag = monitor.landing_lag(orders, as_of)
    counters = feed.event_counters(_feed(spark, data_dir), as_of)
    return monitor.health_stats(lag, counters, monitor.commit_count(commits), report)


def _current_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Current customers, products, orders and order lines, ranked once and stored, so
    that any number of checks reads them without ranking the logs again."""
    tables = {
        "customers": state.cleaned_customers(load(spark, data_dir, "customers_raw")),
        "products": state.current_products(load(spark, data_dir, "products_raw")),
        "orders": state.cleaned_orders(load(spark, data_dir, "orders_raw")),
        "order-items": state.current_order_items(load(spark, data_dir, "order_items_raw")),
    }
    return [materialize(df, new_run_dir(spark, f"current-{name}")) for name, df in tables.items()]


def _outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The two cleaned tables and five metric tables, each log ranked once."""
    customers, products, orders, items = _current_tables(spark, data_dir)
    return {
        "orders": orders,
        "customers": customers,
        "daily_revenue": metrics.daily_revenue(orders),
        "customer_ltv": metrics.customer_ltv(customers, orders),
        "order_funnel": metrics.order_funnel(orders),
        "revenue_by_city": metrics.revenue_by_city(orders, customers),
        "top_products": metrics.top_products(items, products),
    }


# Declared checks of the cleaned and metric tables: (table, key column).
NOT_NULL_CHECKS = (
    ("orders", "id"),
    ("customers", "id"),
    ("daily_revenue", "date"),
    ("customer_ltv", "id"),
    ("order_funnel", "status"),
    ("revenue_by_city", "city"),
    ("top_products", "product_id"),
)
UNIQUE_CHECKS = tuple(c for c in NOT_NULL_CHECKS if c[0] != "customer_ltv")

_OUTPUT_SQL = {
    "orders": CLEANED_ORDERS_SQL,
    "customers": CLEANED_CUSTOMERS_SQL,
    "daily_revenue": mt.DAILY_REVENUE_SQL,
    "customer_ltv": mt.CUSTOMER_LTV_SQL,
    "order_funnel": mt.ORDER_FUNNEL_SQL,
    "revenue_by_city": mt.REVENUE_BY_CITY_SQL,
    "top_products": mt.TOP_PRODUCTS_SQL,
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS failures
        FROM ({_OUTPUT_SQL[t]})"""
    for t, c in NOT_NULL_CHECKS
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven declared not-null checks with their failure counts."""
    out = _outputs(spark, data_dir)
    return quality.check_not_null([(t, c, out[t]) for t, c in NOT_NULL_CHECKS])


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", CAST("{c}" AS VARCHAR) AS value, count(*) AS occurrences
        FROM ({_OUTPUT_SQL[t]}) WHERE "{c}" IS NOT NULL GROUP BY "{c}" HAVING count(*) > 1"""
    for t, c in UNIQUE_CHECKS
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six declared uniqueness checks, listing repeated values."""
    out = _outputs(spark, data_dir)
    return quality.check_unique([(t, c, out[t]) for t, c in UNIQUE_CHECKS])


CHECK_RELATIONSHIPS_SQL = f"""
SELECT * FROM ({CLEANED_ORDERS_SQL}) o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEANED_CUSTOMERS_SQL}) c WHERE c.id = o.customer_id)
"""


def check_relationships(spark: SparkSession, data_dir: str, deletes: str = state.IGNORE) -> DataFrame:
    """Current orders whose customer is missing from current state."""
    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"), deletes=deletes)
    customers = state.cleaned_customers(load(spark, data_dir, "customers_raw"), deletes=deletes)
    return quality.check_relationships(orders, "customer_id", customers, "id")


def _rule_sql(rule: str, sql: str) -> str:
    return f"SELECT '{rule}' AS rule, CAST(({sql}) AS BIGINT) AS violations"


_CURRENT_SQL = {
    "customers": CLEANED_CUSTOMERS_SQL,
    "products": CURRENT_PRODUCTS_SQL,
    "orders": CLEANED_ORDERS_SQL,
    "order_items": CURRENT_ORDER_ITEMS_SQL,
}
_NOT_NULL_SOURCE = {
    "customers": ["name", "email"],
    "products": ["sku", "name", "price_cents"],
    "orders": ["total_cents"],
    "order_items": ["quantity", "price_cents"],
}


def _sharing_sql(table_sql: str, column: str) -> str:
    return (
        f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ({table_sql}) "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


def _orphans_sql(child: str, column: str, parent: str) -> str:
    return (
        f"SELECT count(*) FROM ({child}) ch WHERE ch.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM ({parent}) p WHERE p.id = ch.{column})"
    )


CHECK_SOURCE_CONSTRAINTS_SQL = " UNION ALL ".join(
    [_rule_sql(f"pk_not_null_{t}", f"SELECT count(*) FROM ({s}) WHERE id IS NULL") for t, s in _CURRENT_SQL.items()]
    + [_rule_sql(f"pk_unique_{t}", _sharing_sql(s, "id")) for t, s in _CURRENT_SQL.items()]
    + [
        _rule_sql(f"not_null_{t}_{c}", f"SELECT count(*) FROM ({_CURRENT_SQL[t]}) WHERE {c} IS NULL")
        for t, cols in _NOT_NULL_SOURCE.items()
        for c in cols
    ]
    + [
        _rule_sql("unique_customers_email", _sharing_sql(CLEANED_CUSTOMERS_SQL, "email")),
        _rule_sql("unique_products_sku", _sharing_sql(CURRENT_PRODUCTS_SQL, "sku")),
        _rule_sql("fk_orders_customer_id", _orphans_sql(CLEANED_ORDERS_SQL, "customer_id", CLEANED_CUSTOMERS_SQL)),
        _rule_sql("fk_order_items_order_id", _orphans_sql(CURRENT_ORDER_ITEMS_SQL, "order_id", CLEANED_ORDERS_SQL)),
        _rule_sql(
            "fk_order_items_product_id", _orphans_sql(CURRENT_ORDER_ITEMS_SQL, "product_id", CURRENT_PRODUCTS_SQL)
        ),
    ]
)


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per source-database constraint over current state (21 rules)."""
    return quality.check_source_constraints(*_current_tables(spark, data_dir))



LATE_CHANGE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS raw_table, CAST(_source_ts AS DATE) AS day, count(*) AS changes,
        count(*) FILTER (WHERE date_diff('microsecond', _source_ts, _ingested_at) / 1e6 > 3600) AS late_changes,
        avg(date_diff('microsecond', _source_ts, _ingested_at) / 1e6) AS avg_delay_seconds,
        max(date_diff('microsecond', _source_ts, _ingested_at) / 1e6) AS max_delay_seconds
        FROM {t} GROUP BY 2"""
    for t in RAW_TABLES
)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and source day: changes landed more than an hour late,
    with mean and largest landing delay (the signature of consumer outages)."""
    return monitor.late_change_report(_raw_tables(spark, data_dir))


# Key columns whose hot values matter for joins and aggregations.
SKEW_KEYS = {
    "customers_raw": ["id"],
    "products_raw": ["id"],
    "orders_raw": ["id", "customer_id"],
    "order_items_raw": ["id", "order_id", "product_id"],
}

KEY_SKEW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
        SELECT '{t}' AS "table", '{c}' AS "column",
               CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR)) AS INTEGER) AS rank,
               CAST({c} AS VARCHAR) AS key, count(*) AS rows,
               count(*) / (SELECT count(*) FROM {t}) AS share
        FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= 5"""
    for t, cols in SKEW_KEYS.items()
    for c in cols
)


def key_skew_report(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The most frequent keys of each raw table's key columns and their share
    of rows: where a join or aggregation would concentrate work."""
    raw = _raw_tables(spark, data_dir)
    return monitor.key_skew_report({t: (raw[t], cols) for t, cols in SKEW_KEYS.items()}, top)


ORDER_TOTAL_MISMATCHES_SQL = f"""
WITH o AS ({CLEANED_ORDERS_SQL}),
i AS (
  SELECT order_id, count(*) AS lines, sum(quantity * price_cents) AS line_cents,
         count(*) FILTER (WHERE quantity IS NULL OR price_cents IS NULL) AS gaps
  FROM ({CURRENT_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
), j AS (
  SELECT o.id, o.total_cents, CASE WHEN i.gaps = 0 THEN i.line_cents END AS line_cents, i.lines
  FROM o JOIN i ON o.id = i.order_id
)
SELECT id, total_cents, CAST(line_cents AS BIGINT) AS line_cents, lines,
       CAST(total_cents - line_cents AS BIGINT) AS difference_cents
FROM j WHERE total_cents IS DISTINCT FROM line_cents
"""


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose total differs from the sum of their current lines
    (later line edits, or damaged totals)."""
    orders = state.cleaned_orders(load(spark, data_dir, "orders_raw"))
    items = state.current_order_items(load(spark, data_dir, "order_items_raw"))
    return quality.order_total_mismatches(orders, items)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and kinds of values that the stored messages carry, beside the declared ones."""
    return drift.schema_drift(load(spark, data_dir, "change_messages"))
