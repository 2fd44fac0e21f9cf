"""Packaged live-dashboard jobs for a period and clock, with equivalent
DuckDB SQL (stated for the default period and clock) for testing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import live, state
from tidemark.plans.common import AS_OF, PERIOD, load
from tidemark.plans.current_state import CLEANED_CUSTOMERS_SQL, CLEANED_ORDERS_SQL
from tidemark.session import new_run_dir
from tidemark.sources.tables import export_csv, materialize


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.cleaned_orders(load(spark, data_dir, "orders_raw"))


def _sql_ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


_B = live.period_bounds(PERIOD, AS_OF)
_CUR = f"coalesce(created_at >= {_sql_ts(_B.current_start)}, false)"
_PREV = (
    f"coalesce(created_at >= {_sql_ts(_B.previous_start)} AND created_at < "
    f"{_sql_ts(_B.current_start)}, false)"
    if _B.previous_start
    else "false"
)
_TAGGED = f"(SELECT *, {_CUR} AS cur, {_PREV} AS prev FROM ({CLEANED_ORDERS_SQL}))"
_CURRENT = f"(SELECT * FROM {_TAGGED} WHERE cur)"

TAG_PERIOD_SQL = f"SELECT id, created_at, cur AS in_current, prev AS in_previous FROM {_TAGGED}"


def tag_period(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Each current order flagged as in the selected period or the one before."""
    return live.tag_period(_orders(spark, data_dir), period, as_of)


LIVE_KPIS_SQL = f"""
SELECT '{_B.period}' AS period,
  CAST(coalesce(sum(CASE WHEN cur THEN total_cents END), 0) AS DOUBLE) / 100.0 AS revenue_usd,
  count(*) FILTER (WHERE cur) AS total_orders,
  coalesce(CAST(sum(CASE WHEN cur THEN total_cents END) AS DOUBLE)
           / count(CASE WHEN cur THEN total_cents END) / 100.0, 0) AS avg_order_value,
  CAST(coalesce(sum(CASE WHEN cur AND status = 'delivered' THEN total_cents END), 0) AS DOUBLE)
       / 100.0 AS delivered_revenue,
  count(*) FILTER (WHERE cur AND status = 'delivered') AS delivered_orders,
  count(DISTINCT CASE WHEN cur THEN customer_id END) AS buying_customers,
  CAST(coalesce(sum(CASE WHEN prev THEN total_cents END), 0) AS DOUBLE) / 100.0 AS prev_revenue,
  count(*) FILTER (WHERE prev) AS prev_orders,
  coalesce(CAST(sum(CASE WHEN prev THEN total_cents END) AS DOUBLE)
           / count(CASE WHEN prev THEN total_cents END) / 100.0, 0) AS prev_aov
FROM {_TAGGED}
"""


def live_kpis(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Headline numbers for the period and the one before."""
    return live.live_kpis(_orders(spark, data_dir), period, as_of)


def _pct_sql(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} <> 0 AND {cur} IS NOT NULL THEN "
        f"round_even((CAST({cur} AS DOUBLE) - {prev}) / {prev} * 100.0, 1) END"
    )


PERIOD_DELTAS_SQL = f"""
SELECT {_pct_sql("revenue_usd", "prev_revenue")} AS revenue_pct,
       {_pct_sql("total_orders", "prev_orders")} AS orders_pct,
       {_pct_sql("avg_order_value", "prev_aov")} AS aov_pct
FROM ({LIVE_KPIS_SQL})
"""


def period_deltas(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Percent change of revenue, orders and average value against the previous period."""
    return live.period_deltas(live_kpis(spark, data_dir, period, as_of))


REALIZED_SHARE_SQL = f"""
SELECT CAST(CASE WHEN revenue_usd > 0
            THEN floor((200 * round(delivered_revenue * 100) + round(revenue_usd * 100))
                       / (2 * round(revenue_usd * 100))) ELSE 0 END AS BIGINT) AS realized_pct
FROM ({LIVE_KPIS_SQL})
"""


def realized_share(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Delivered revenue as a whole percent of booked revenue."""
    return live.realized_share(live_kpis(spark, data_dir, period, as_of))


ACTIVE_CUSTOMERS_SQL = f"SELECT count(*) AS active_customers FROM ({CLEANED_CUSTOMERS_SQL})"


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers in current state."""
    return live.active_customers(state.cleaned_customers(load(spark, data_dir, "customers_raw")))


LIVE_BY_STATUS_SQL = f"""
SELECT status, count(*) AS orders, CAST(coalesce(sum(total_cents), 0) AS DOUBLE) / 100.0 AS revenue
FROM {_CURRENT} GROUP BY status
"""


def live_by_status(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Current-period orders and revenue per status."""
    return live.live_by_status(_orders(spark, data_dir), period, as_of)


LIVE_REVENUE_BY_DAY_SQL = f"""
SELECT strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS date, count(*) AS orders,
       CAST(coalesce(sum(total_cents), 0) AS DOUBLE) / 100.0 AS revenue
FROM {_CURRENT} GROUP BY 1 ORDER BY 1
"""


def live_revenue_by_day(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Current-period orders and revenue per order date, oldest first."""
    return live.live_revenue_by_day(_orders(spark, data_dir), period, as_of)


STATUS_MIX_SQL = f"""
SELECT status, orders FROM ({LIVE_BY_STATUS_SQL})
WHERE status IN ('pending', 'processing', 'shipped', 'delivered')
ORDER BY CASE status WHEN 'pending' THEN 0 WHEN 'processing' THEN 1 WHEN 'shipped' THEN 2 ELSE 3 END
"""


def status_mix(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Current-period counts of the known stages that occur, in stage order."""
    return live.status_mix(live_by_status(spark, data_dir, period, as_of))


CONVERSION_FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'pending') AS n0,
         count(*) FILTER (WHERE status = 'processing') AS n1,
         count(*) FILTER (WHERE status = 'shipped') AS n2,
         count(*) FILTER (WHERE status = 'delivered') AS n3
  FROM {_CURRENT}
), r AS (
  SELECT * FROM (
    SELECT 0 AS pos, 'pending' AS stage, n0 + n1 + n2 + n3 AS reached, n0 + n1 + n2 + n3 AS total FROM c
    UNION ALL SELECT 1, 'processing', n1 + n2 + n3, n0 + n1 + n2 + n3 FROM c
    UNION ALL SELECT 2, 'shipped', n2 + n3, n0 + n1 + n2 + n3 FROM c
    UNION ALL SELECT 3, 'delivered', n3, n0 + n1 + n2 + n3 FROM c)
), p AS (
  SELECT pos, stage, reached,
         CAST(CASE WHEN total > 0 THEN floor((200 * reached + total) / (2 * total)) ELSE 0 END AS BIGINT) AS pct
  FROM r
)
SELECT stage, CAST(reached AS BIGINT) AS reached, pct,
       CAST(lag(pct) OVER (ORDER BY pos) - pct AS BIGINT) AS "drop"
FROM p ORDER BY pos
"""


def conversion_funnel(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Share of current orders reaching each stage, with the drop between stages."""
    return live.conversion_funnel(_orders(spark, data_dir), period, as_of)


RECENT_ORDERS_SQL = f"""
SELECT id, status, amount, created_text AS created_at FROM (
  SELECT id, status, CAST(total_cents AS DOUBLE) / 100.0 AS amount, created_at,
         strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_text
  FROM {_CURRENT} ORDER BY created_at DESC, id LIMIT 40)
ORDER BY created_at DESC, id
"""


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    period: str = PERIOD,
    as_of: dt.datetime = AS_OF,
    n: int = 40,
) -> DataFrame:
    """The newest orders of the current period."""
    return live.recent_orders(_orders(spark, data_dir), period, as_of, n)


DRILL_DOWN_STATUS = "processing"
DRILL_DOWN_SQL = f"SELECT * FROM ({RECENT_ORDERS_SQL}) WHERE status = '{DRILL_DOWN_STATUS}'"


def drill_down(
    spark: SparkSession,
    data_dir: str,
    period: str = PERIOD,
    as_of: dt.datetime = AS_OF,
    n: int = 40,
    status: str | None = DRILL_DOWN_STATUS,
    day: str | None = None,
) -> DataFrame:
    """The recent-order list filtered by a clicked status and/or day."""
    return live.drill_down(recent_orders(spark, data_dir, period, as_of, n), status, day)


# The exact counts that the estimates are checked against.
EXACT_LIVE_BUYERS_SQL = f"""
SELECT count(DISTINCT CASE WHEN cur THEN customer_id END) AS buyers_approx,
       count(DISTINCT CASE WHEN prev THEN customer_id END) AS prev_buyers_approx
FROM {_TAGGED}
"""


def approx_live_buyers(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Approximate distinct buyers in the period and the one before."""
    return live.approx_live_buyers(_orders(spark, data_dir), period, as_of)


EXPORT_REVENUE_BY_DAY_CSV_SQL = f"""
SELECT date, orders, revenue AS revenue_usd FROM ({LIVE_REVENUE_BY_DAY_SQL}) ORDER BY date
"""


def export_revenue_by_day_csv(
    spark: SparkSession,
    data_dir: str,
    period: str = PERIOD,
    as_of: dt.datetime = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write the live revenue-by-day view as CSV (header date,orders,revenue_usd)
    and return the file read back."""
    by_day = live_revenue_by_day(spark, data_dir, period, as_of).withColumnRenamed(
        "revenue", "revenue_usd"
    )
    path = export_csv(by_day, target or new_run_dir(spark, "revenue-by-day-csv"))
    return (
        spark.read.schema("date string, orders bigint, revenue_usd double")
        .option("header", True)
        .csv(path)
        .orderBy("date")
    )


DASHBOARD_COLUMNS = {
    "period": "string", "part": "string", "label": "string", "orders": "bigint",
    "value": "double", "drop": "bigint", "status": "string", "created_at": "string",
}


def live_dashboard(
    spark: SparkSession, data_dir: str, period: str = PERIOD, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """All live views of a period as one result, a row per part and label.

    Orders and customers are ranked once and stored, so every part shows the same
    snapshot under the same clock."""
    orders = materialize(_orders(spark, data_dir), new_run_dir(spark, "dashboard-orders"))
    customers = state.cleaned_customers(load(spark, data_dir, "customers_raw"))
    views = live.live_dashboard(orders, customers, period, as_of)
    used = live.period_bounds(period, as_of).period

    def rows(part: str, df: DataFrame, **columns: str) -> DataFrame:
        """``columns`` names the view's column for each column of the result."""
        own = columns | {"period": None, "part": None}
        return df.select(*[
            (F.lit({"period": used, "part": part}[name]) if name in ("period", "part")
             else F.col(own[name]) if name in own else F.lit(None)).cast(kind).alias(name)
            for name, kind in DASHBOARD_COLUMNS.items()
        ])

    def by_name(df: DataFrame) -> DataFrame:
        """A one-row view turned into a row per column."""
        pairs = [
            F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
            for c in df.columns if c != "period"
        ]
        return df.select(F.inline(F.array(*pairs)))

    parts = [
        rows("kpis", by_name(views["kpis"]), label="label", value="value"),
        rows("kpis", by_name(views["active_customers"]), label="label", value="value"),
        rows("deltas", by_name(views["deltas"]), label="label", value="value"),
        rows("by_status", views["by_status"], label="status", orders="orders", value="revenue"),
        rows("revenue_by_day", views["revenue_by_day"], label="date", orders="orders", value="revenue"),
        rows("status_mix", views["status_mix"], label="status", orders="orders"),
        rows("funnel", views["conversion_funnel"], label="stage", orders="reached", value="pct", drop="drop"),
        rows("realized", by_name(views["realized_share"]), label="label", value="value"),
        rows("recent_orders", views["recent_orders"], label="id", value="amount", status="status",
             created_at="created_at"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
