"""One document per order, with its customer, lines and product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import lookup

LINES = "array<struct<line_id:bigint,product_id:bigint,product_name:string,quantity:bigint,price_cents:bigint>>"


def order_documents(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Nested documents from current orders, customers, lines and products.

    Lines are ordered by id, NULL last; an order without lines has an empty list. Orders
    without id, and lines of no known order, appear nowhere. The inputs are read several
    times, so give stored tables.
    """
    names = products.where("id is not null").select(F.col("id").alias("_product"), F.col("name").alias("product_name"))
    lines = lookup(items.where("order_id is not null"), "product_id", names, "_product")
    # The flag puts a line without id behind the others.
    line = F.struct(
        F.col("id").isNull().alias("last"), F.col("id").alias("line_id"), "product_id", "product_name", "quantity",
        "price_cents",
    )
    listed = lines.groupBy(F.col("order_id").alias("_order")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    plain = F.transform("lines", lambda e: F.struct(
        *[e[c].alias(c) for c in ("line_id", "product_id", "product_name", "quantity", "price_cents")]
    ))
    known = customers.where("id is not null").select(
        F.col("id").alias("_customer"), F.col("name").alias("customer_name"), "city"
    )
    found = lookup(orders.where("id is not null"), "customer_id", known, "_customer")
    return found.join(listed, F.col("id") == F.col("_order"), "left").select(
        "id", "customer_id", "customer_name", "city", "status", "total_cents", "created_at",
        F.coalesce(plain, F.array().cast(LINES)).alias("lines"),
    )
