"""Data-quality checks. Each returns its offending rows or violation counts;
no rows (or zero counts) means the check passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: table, column and the number of rows where the column is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), "failures"
    )


def check_not_null(checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per (table, column, output) check with its NULL count."""
    return reduce(DataFrame.unionByName, [not_null_failures(df, t, c) for t, c, df in checks])


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of the column occurring more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table"),
            F.lit(column).alias("column"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def check_unique(checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [repeated_values(df, t, c) for t, c, df in checks])


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    The orphan references are found first, from one row per distinct
    reference; the child rows are then picked by a semi-join against that
    (normally tiny) key set, which adaptive execution broadcasts, so a hot
    reference never concentrates the child rows in one task."""
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref")).distinct()
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = refs.join(keys, refs["_ref"] == keys["_parent_key"], "left_anti")
    return child.join(orphans, child[column] == orphans["_ref"], "left_semi")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: the number of child rows whose non-NULL reference matches no
    parent. Child rows are first counted per reference (partial aggregation
    collapses a hot key before the shuffle), so the anti-join sees one row per
    distinct reference however skewed the references are."""
    per_key = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = per_key.join(keys, per_key["_ref"] == keys["_parent_key"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations"))


def _orphan_rule(child: DataFrame, column: str, parent: DataFrame, field: str, rule: str) -> DataFrame:
    return orphan_count(child, column, parent, field).select(F.lit(rule).alias("rule"), "violations")


def _rows_sharing(df: DataFrame, column: str, rule: str) -> DataFrame:
    """Rows whose non-NULL value is shared with another row."""
    dup = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def _null_counts(df: DataFrame, table: str, columns: list[str], prefix: str) -> DataFrame:
    """Several not-null rules of one table in a single pass, one row per rule."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rules = F.array(
        *[F.struct(F.lit(f"{prefix}_{table}_{c}").alias("rule"), F.col(c).alias("violations")) for c in columns]
    )
    return counts.select(F.inline(rules))


def check_source_constraints(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Audit current state against the source database's constraints: primary
    keys, NOT NULL columns, unique email and SKU, and three foreign keys.
    One row per rule (21 in all) with its violation count."""
    tables = {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": order_items,
    }
    not_null = {
        "customers": ["name", "email"],
        "products": ["sku", "name", "price_cents"],
        "orders": ["total_cents"],
        "order_items": ["quantity", "price_cents"],
    }
    parts = []
    for t, df in tables.items():
        parts.append(
            df.agg(F.count_if(F.col("id").isNull()).alias("violations")).select(
                F.lit(f"pk_not_null_{t}").alias("rule"), "violations"
            )
        )
        parts.append(_rows_sharing(df, "id", f"pk_unique_{t}"))
    for t, cols in not_null.items():
        parts.append(
            _null_counts(tables[t], t, cols, "not_null").select(
                F.col("rule"), F.col("violations")
            )
        )
    parts.append(_rows_sharing(customers, "email", "unique_customers_email"))
    parts.append(_rows_sharing(products, "sku", "unique_products_sku"))
    parts.append(_orphan_rule(orders, "customer_id", customers, "id", "fk_orders_customer_id"))
    parts.append(_orphan_rule(order_items, "order_id", orders, "id", "fk_order_items_order_id"))
    parts.append(
        _orphan_rule(order_items, "product_id", products, "id", "fk_order_items_product_id")
    )
    return reduce(DataFrame.unionByName, parts)


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose stored total differs from the sum of their current
    lines (quantity times unit price): ``id, total_cents, line_cents, lines,
    difference_cents``. Only orders with at least one line are compared; a
    NULL total, or a line sum with a NULL part, counts as a difference. Lines
    are summed per order first, so the join sees one row per order."""
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("price_cents")).alias("line_cents"),
        F.count_if(F.col("quantity").isNull() | F.col("price_cents").isNull()).alias("_gaps"),
    )
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "inner")
    line_cents = F.when(F.col("_gaps") == 0, F.col("line_cents"))
    return joined.where(~F.col("total_cents").eqNullSafe(line_cents)).select(
        "id",
        "total_cents",
        line_cents.alias("line_cents"),
        "lines",
        (F.col("total_cents") - line_cents).alias("difference_cents"),
    )
