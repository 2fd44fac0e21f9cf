"""Business metrics over current state.

Money is summed in integer cents and divided by 100.0 once, so results do not
depend on row order. Joins against customers or products aggregate the large
side by its foreign key first: the hot wholesale customer and the best-selling
product then collapse to one row each (partial aggregation runs before the
shuffle), and the join itself sees one row per key on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.specs import STAGES

# Relative standard deviation of the distinct-buyer sketches: 2^13 registers,
# about 1.15% standard error, so a 5% error is more than four standard errors
# away, at half the sketch size (and merge cost) of 2^14 registers.
BUYER_RSD = 0.015


def _usd_sum(cents: str) -> Column:
    return F.sum(cents) / F.lit(100.0)


def _usd_avg(cents: str) -> Column:
    return F.try_divide(F.sum(cents), F.count(cents)) / F.lit(100.0)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per UTC order date: order_count, revenue_usd, avg_order_value,
    unique_customers, delivered_orders; newest first, NULL date last."""
    return (
        orders.groupBy(F.to_date("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            _usd_sum("total_cents").alias("revenue_usd"),
            _usd_avg("total_cents").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_if(F.col("status") == "delivered").alias("delivered_orders"),
        )
        .orderBy(F.col("date").desc_nulls_last())
    )


def approx_daily_buyers(orders: DataFrame, rsd: float = BUYER_RSD) -> DataFrame:
    """Per UTC order date: exact order_count and an HyperLogLog estimate of the
    distinct buyers, which needs no per-date distinct shuffle."""
    return (
        orders.groupBy(F.to_date("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.approx_count_distinct("customer_id", rsd).alias("buyers_approx"),
        )
        .orderBy(F.col("date").desc_nulls_last())
    )


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime value per customer over delivered orders, highest first.

    Customers without a delivered order and orders without a known customer
    are absent (the join is inner)."""
    per_customer = (
        orders.where(F.col("status") == "delivered")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_cents").alias("_cents"),
            F.count("total_cents").alias("_priced"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    joined = customers.join(per_customer, customers["id"] == per_customer["customer_id"], "inner")
    return joined.select(
        "id",
        "name",
        "email",
        "city",
        "total_orders",
        (F.col("_cents") / F.lit(100.0)).alias("lifetime_value_usd"),
        (F.try_divide(F.col("_cents"), F.col("_priced")) / F.lit(100.0)).alias("avg_order_value"),
        "last_order_at",
    ).orderBy(F.col("lifetime_value_usd").desc_nulls_last(), F.col("id").asc_nulls_last())


def stage_rank(status: Column, stages: tuple[str, ...] = STAGES) -> Column:
    """Position of a status in the stage list, len(stages) for anything else."""
    rank = F.lit(len(stages))
    for i, stage in reversed(list(enumerate(stages))):
        rank = F.when(status == stage, F.lit(i)).otherwise(rank)
    return rank


def order_funnel(orders: DataFrame) -> DataFrame:
    """Order count and revenue per exact status: stages in flow order, then
    other statuses alphabetically, NULL last. Counts are not cumulative."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), _usd_sum("total_cents").alias("revenue_usd"))
        .orderBy(stage_rank(F.col("status")), F.col("status").asc_nulls_last())
    )


def revenue_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per current customer city, highest revenue first."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_cents").alias("_cents")
    )
    cities = customers.where(F.col("city").isNotNull()).select("id", "city")
    joined = per_customer.join(cities, per_customer["customer_id"] == cities["id"], "inner")
    return (
        joined.groupBy("city")
        .agg(
            F.sum("_orders").cast("bigint").alias("orders"),
            (F.sum("_cents") / F.lit(100.0)).alias("revenue_usd"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def top_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product from current lines, highest revenue first.

    Revenue uses each line's own unit price; order status plays no part."""
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("price_cents")).alias("_cents"),
    )
    names = products.select("id", F.col("name").alias("product_name"), "category")
    joined = per_product.join(names, per_product["product_id"] == names["id"], "inner")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "units_sold",
        (F.col("_cents") / F.lit(100.0)).alias("revenue_usd"),
    ).orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def deletion_impact(orders: DataFrame) -> DataFrame:
    """Per order date, the cancelled ("ghost") orders still counted when deletes
    are ignored, and their share of the day's reported revenue.

    ``orders`` says for each order whether it was cancelled (see
    ``state.orders_with_cancellation``)."""
    per_day = orders.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count_if("cancelled").alias("ghost_orders"),
        F.sum(F.when(F.col("cancelled"), F.col("total_cents"))).alias("_ghost_cents"),
        F.sum("total_cents").alias("_day_cents"),
    )
    return per_day.where(F.col("ghost_orders") > 0).select(
        "date",
        "ghost_orders",
        (F.col("_ghost_cents") / F.lit(100.0)).alias("ghost_revenue_usd"),
        F.when(F.col("_day_cents") != 0, F.col("_ghost_cents") / F.col("_day_cents")).alias(
            "share_of_revenue"
        ),
    ).orderBy(F.col("date").desc_nulls_last())


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows in the given order (a top-k, planned as one
    take-ordered step with no full sort)."""
    return df.orderBy(*order).limit(n)


def latest_daily_revenue(daily: DataFrame, n: int = 30) -> DataFrame:
    """The n newest days that have orders; the NULL-date row ranks last."""
    return top_n(daily, n, F.col("date").desc_nulls_last())


def top_customers(ltv: DataFrame, n: int = 10) -> DataFrame:
    """The n highest lifetime values, numbered 1..n."""
    order = [F.col("lifetime_value_usd").desc_nulls_last(), F.col("id").asc_nulls_last()]
    top = top_n(ltv, n, *order)
    # At most n rows reach this window, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *ltv.columns).orderBy("rank")


def best_selling_products(products: DataFrame, n: int = 10) -> DataFrame:
    return top_n(
        products, n, F.col("revenue_usd").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )


def top_cities(by_city: DataFrame, n: int = 10) -> DataFrame:
    return top_n(by_city, n, F.col("revenue_usd").desc_nulls_last(), F.col("city").asc_nulls_last())


def stage_durations(spans: DataFrame) -> DataFrame:
    """Per status and UTC day of first entering it: orders that entered, orders
    that have moved on, and the mean and longest hours until they did."""
    hours = F.timestamp_diff("MICROSECOND", F.col("entered_at"), F.col("left_at")) / F.lit(3.6e9)
    return (
        spans.groupBy("status", F.to_date("entered_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("entered"),
            F.count("left_at").alias("left"),
            F.avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
        .orderBy(F.col("day").asc_nulls_last(), stage_rank(F.col("status")), F.col("status").asc_nulls_last())
    )


def revenue_by_city_at_order_time(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Orders and revenue per the city each order's customer had when the order
    was placed (``cities`` gives each order that city, see ``asof``); orders
    without a known customer or city drop out. Highest revenue first."""
    return (
        cities.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum("total_cents") / F.lit(100.0)).alias("revenue_usd"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("city").asc_nulls_last())
    )
