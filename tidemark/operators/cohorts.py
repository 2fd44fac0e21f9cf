"""How sales develop: returning customers, every subtotal, revised days, and forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lookup import lookup

BLOCK_DAYS = 28
PAST_BLOCKS = 6
HISTORY_WEEKS = 12  # that a forecast learns from
CUSTOMER_DAYS = 90
CUSTOMER_HISTORY = 360
DIMENSIONS = ("month", "city", "category", "status")


def _month(time: Column) -> Column:
    return F.to_date(F.date_trunc("month", time))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers per month of their first order and month of a later one.

    A customer's orders collapse to one row per month before anything else, so a customer
    with a tenth of all orders is a few rows like any other."""
    placed = orders.where("customer_id is not null and created_at is not null")
    months = placed.select("customer_id", _month(F.col("created_at")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort").cast("int")
    counts = months.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Everyone ordered in month 0. A cohort has a row per calendar month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    counts = counts.withColumn("cohort_size", size)
    return counts.withColumn("retained", F.col("customers") / F.col("cohort_size"))


def sales_cube(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for every combination of month, city, category
    and status, and for every subset of these dimensions (``grouped_by``).

    Lines are first added up per order and category, so a row stands for one order and
    needs no distinct count; subsets without the category start from whole orders. The
    combinations that each customer bought in are collected per customer, so no task keeps
    more of them at once than a customer has. The inputs are read several times, so give
    stored tables.
    """
    kinds = products.where("id is not null").select(F.col("id").alias("_product"), "category")
    lines = lookup(items.where("order_id is not null"), "product_id", kinds, "_product")
    cents = F.sum(F.col("quantity") * F.col("price_cents")).alias("cents")
    by_kind = lines.groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), cents)
    cities = customers.where("id is not null").select(F.col("id").alias("_customer"), "city")
    placed = lookup(orders.where("id is not null"), "customer_id", cities, "_customer").select(
        F.col("id").alias("order_id"), "customer_id", "city", "status", _month(F.col("created_at")).alias("month")
    )
    whole = by_kind.groupBy("order_id").agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    whole = whole.withColumn("category", F.lit(None).cast("string"))
    subsets = [names for n in range(len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, n)]
    types = {"month": "date"}

    def combination(names: tuple[str, ...], value: Callable[[str], Column] = F.col) -> Column:
        values = [(value(d) if d in names else F.lit(None)).cast(types.get(d, "string")).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit(",".join(names)).alias("grouped_by"), *values)

    def sums(rows: DataFrame, with_kind: bool) -> DataFrame:
        choices = F.array(*[combination(names) for names in subsets if ("category" in names) == with_kind])
        return rows.join(placed, "order_id").select(F.inline(choices), "order_id", "units", "cents")

    def seen(names: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("bought_in", lambda row: combination(names, row.getField)))

    sold = by_kind.join(placed.where("customer_id is not null"), "order_id")
    bought_in = sold.groupBy("customer_id").agg(F.collect_set(F.struct(*DIMENSIONS)).alias("bought_in"))
    buyers = bought_in.select(F.inline(F.concat(*[seen(names) for names in subsets])), "customer_id")
    rows = sums(by_kind, True).unionByName(sums(whole, False)).unionByName(buyers, allowMissingColumns=True)
    return rows.groupBy("grouped_by", *DIMENSIONS).agg(
        F.count("order_id").alias("orders"), F.count("customer_id").alias("customers"), F.sum("units").alias("units"),
        (F.sum("cents") / F.lit(100.0)).alias("revenue_usd"),
    )


def daily_revenue_revisions(orders_raw: DataFrame) -> DataFrame:
    """Each day's orders and revenue as reported on the days on which they changed.

    An order's best change so far is followed over the days on which its changes landed.
    Where it moves to another day or amount, it is taken from the old day's figures and
    added to the new one's; running sums of these differences are the reports. So every
    change is read once, however many reports there are.
    """
    fields = ["_source_lsn", "_event_ts", "customer_id", "status", "total_cents", "created_at"]
    live = orders_raw.where(F.col("_op") != "d")
    landed = live.groupBy("id", F.to_date("_ingested_at").alias("landed_on")).agg(F.max(F.struct(*fields)).alias("best"))
    so_far = Window.partitionBy("id").orderBy("landed_on")
    counted = F.struct(F.to_date("best.created_at").alias("date"), F.col("best.total_cents").alias("cents"))
    steps = landed.withColumn("best", F.max("best").over(so_far)).select("id", "landed_on", counted.alias("new"))
    steps = steps.withColumn("old", F.lag("new").over(so_far)).where(~F.col("new").eqNullSafe(F.col("old")))

    def moved(side: str, sign: int) -> DataFrame:
        row = steps.where(F.col(side).isNotNull()).select("landed_on", f"{side}.*")
        return row.select(
            "date", "landed_on", F.lit(sign).alias("n"), (F.col("cents") * sign).alias("cents"),
            F.when(F.col("cents").isNotNull(), sign).otherwise(0).alias("priced"),
        )

    changes = moved("new", 1).union(moved("old", -1)).groupBy("date", "landed_on").agg(
        *[F.sum(c).alias(c) for c in ("n", "cents", "priced")]
    )
    # A date has at most one row per landing day.
    along = Window.partitionBy("date").orderBy("landed_on")
    sums = changes.select("date", "landed_on", *[F.sum(c).over(along).alias(c) for c in ("n", "cents", "priced")])
    report = sums.select(
        "date", "landed_on", F.col("n").alias("order_count"),
        F.when(F.col("priced") > 0, F.col("cents") / F.lit(100.0)).alias("revenue_usd"),
    )
    before = report.select(
        "*", F.coalesce(F.lag("order_count").over(along), F.lit(0)).alias("_n"), F.lag("revenue_usd").over(along).alias("_usd")
    )
    return before.where("order_count <> _n or not (revenue_usd <=> _usd)").select(
        "date", "landed_on", "order_count", "revenue_usd", F.date_diff("landed_on", "date").alias("days_after")
    )


def forecast_daily_revenue(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily revenue of the next four weeks and, as if made in time, of six past blocks of
    four weeks, beside what came in (NULL from ``as_of`` on).

    A day's forecast lies half-way between the mean of its weekday and the mean of all days
    over the twelve weeks before its block: weekdays differ, but single days vary more.
    Days without orders count as 0.
    """
    spark = daily.sparkSession
    blocks = F.explode(F.sequence(F.lit(-PAST_BLOCKS), F.lit(0))).alias("block")
    start = F.date_add(F.lit(as_of), F.col("block") * BLOCK_DAYS)
    revenue = F.coalesce(F.col("revenue_usd"), F.lit(0.0))
    days = daily.where(F.col("date").isNotNull()).select("date", revenue.alias("revenue"))
    # Every day counts for the blocks that follow it within twelve weeks.
    ahead = F.date_diff(start, F.col("date"))
    past = days.select("date", "revenue", blocks).where((ahead > 0) & (ahead <= 7 * HISTORY_WEEKS))
    by_weekday = past.groupBy("block", F.weekday("date").alias("weekday")).agg(F.sum("revenue").alias("own"))
    overall = past.groupBy("block").agg(F.sum("revenue").alias("every"))
    grid = spark.range(1).select(blocks).select(
        "block", F.explode(F.sequence(start, F.date_add(start, BLOCK_DAYS - 1))).alias("date")
    )
    mean = (F.coalesce("own", F.lit(0.0)) + F.coalesce("every", F.lit(0.0)) / 7) / (2 * HISTORY_WEEKS)
    shown = F.when(F.col("date") < F.lit(as_of), F.coalesce("revenue", F.lit(0.0)))
    return (
        grid.withColumn("weekday", F.weekday("date"))
        .join(by_weekday, ["block", "weekday"], "left")
        .join(overall, "block", "left")
        .join(days, "date", "left")
        .select("date", shown.alias("revenue_usd"), mean.alias("forecast_usd"))
    )


def forecast_customer_revenue(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue that each customer will bring in the next 90 days, and the same forecast
    made 90 days ago beside what came in.

    A customer is expected to go on ordering as often as in the 360 days before, at the
    mean value of all orders in those days. One pass adds up each customer's orders.
    """
    placed = orders.where("customer_id is not null").where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
    starts = {"now": as_of, "past": as_of - dt.timedelta(CUSTOMER_DAYS)}

    def between(first: dt.date, last: dt.date) -> Column:
        begin, end = (F.lit(d).cast("timestamp_ntz") for d in (first, last))
        return (F.col("created_at") >= begin) & (F.col("created_at") < end)

    recent = {name: between(day - dt.timedelta(CUSTOMER_HISTORY), day) for name, day in starts.items()}
    values = placed.agg(*[F.avg(F.when(recent[n], F.col("total_cents"))).alias(n) for n in starts]).first()
    quarter = CUSTOMER_DAYS / CUSTOMER_HISTORY

    def expected(name: str) -> Column:
        return F.count_if(recent[name]) * F.lit(quarter * max(values[name] or 0.0, 0.0) / 100.0)

    block = F.sum(F.when(between(starts["past"], as_of), F.col("total_cents")))
    known = F.min("created_at") < F.lit(starts["past"]).cast("timestamp_ntz")
    return placed.groupBy("customer_id").agg(
        F.coalesce(block / F.lit(100.0), F.lit(0.0)).alias("revenue_usd"),
        F.when(known, expected("past")).alias("backtest_usd"),
        expected("now").alias("forecast_usd"),
    )
