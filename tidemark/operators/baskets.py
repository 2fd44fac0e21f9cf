"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # products of one order that are paired at once


def products_bought_together(items: DataFrame, store, block: int = BLOCK) -> DataFrame:
    """Pairs of products with the number of orders that hold both, and their lift: how
    much more often that is than if products were chosen independently.

    ``items`` are current order lines; those without order or product don't count.
    ``store(df, name)`` writes an intermediate table and returns its scan.

    An order's products are dealt into blocks of about ``block``, and every two blocks of
    an order are paired in a row of their own. So the pairs of an order with thousands of
    products arise in many tasks, and all of them are counted.
    """
    lines = items.where("order_id is not null and product_id is not null")
    bought = store(lines.select("order_id", "product_id").distinct(), "bought-products")
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    large = sizes.where("blocks > 1")

    small = bought.join(large, "order_id", "left_anti").groupBy("order_id").agg(
        F.collect_list("product_id").alias("one")
    )
    pairs = _pairs(small.select("one", F.col("one").alias("other"), F.lit(True).alias("same")))

    # Hot orders: the blocks of an order meet pairwise, spread by order and both blocks.
    dealt = bought.join(large, "order_id").withColumn("at", F.pmod(F.xxhash64("product_id"), "blocks"))
    parts = dealt.groupBy("order_id", "at").agg(F.collect_list("product_id").alias("one"))
    others = parts.select("order_id", F.col("at").alias("to"), F.col("one").alias("other"))
    met = parts.join(others, "order_id").where("at <= to").repartition("order_id", "at", "to")
    pairs = pairs.union(_pairs(met.select("one", "other", (F.col("at") == F.col("to")).alias("same"))))

    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    single = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = bought.agg(F.count_distinct("order_id")).first()[0]

    def sold(name: str) -> DataFrame:
        return single.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))

    lift = F.col("orders") * F.lit(float(total)) / F.col("orders_a") / F.col("orders_b")
    return together.join(sold("a"), "product_a").join(sold("b"), "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )


def _pairs(blocks: DataFrame) -> DataFrame:
    """Every pair of a product in ``one`` and a product in ``other``, smaller id first.
    Where both are the ``same`` block, each pair once."""
    rows = blocks.select(F.explode("one").alias("a"), "other", "same")
    rows = rows.select("a", "same", F.explode("other").alias("b")).where(~F.col("same") | (F.col("a") < F.col("b")))
    return rows.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
