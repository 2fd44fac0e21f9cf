"""New orders, released once with all their lines as soon as both have landed.

Orders and lines are captured by table, so either may land first. Their inserts are read
as one stream and kept per order until the lines add up to the order's total. From then on
only its id stays in the state, so that replays and later changes never release an order
again. The state lies in Spark's state store, which saves only what a micro-batch
changed, and the file sink's commit log makes every release land exactly once. Orders
share entries of the state, so that one call of Python handles many of them.

A release depends on commit times, not on batches, as long as each table's commits arrive
in order and lines are not read behind the orders that landed after them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions import times

# Entries of the state that orders are dealt to by a hash of their id. Checkpoints depend
# on this number.
BUCKETS = 1 << 14

# A released order as the stateful step writes it, with times in microseconds.
_RELEASE = (
    "id bigint, customer_id bigint, total_cents bigint, created_at bigint, released_at bigint, "
    "lines array<struct<line_id:bigint,product_id:bigint,quantity:bigint,price_cents:bigint>>"
)


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def _inserts(raw: DataFrame, order: str, line: Column, values: list[Column]) -> DataFrame:
    """Inserts as JSON arrays: line, commit time, LSN, capture time, values. Text keeps
    64-bit integers exact beside NULLs on their way through pandas."""
    fields = [line.cast("bigint"), _micros("_ingested_at"), F.col("_source_lsn"), _micros("_event_ts"), *values]
    named = F.struct(*[field.alias(f"f{i}") for i, field in enumerate(fields)])
    kept = raw.where((F.col("_op") == "c") & F.col("id").isNotNull() & F.col(order).isNotNull())
    return kept.select(F.col(order).alias("order_id"), F.to_json(named, {"ignoreNullFields": "false"}).alias("row"))


def _first_inserts(rows: list[list]) -> dict[int | None, list]:
    """The insert that counts for the order (key None) and for each line: the one that
    landed first, then the one with the highest LSN, capture time and values."""

    def rank(row: list) -> tuple:
        return -row[1], *[(value is not None, value) if value is not None else (False,) for value in row[2:]]

    first: dict[int | None, list] = {}
    for row in rows:
        if row[0] not in first or rank(row) > rank(first[row[0]]):
            first[row[0]] = row
    return first


def release(order_id: int, first: dict[int | None, list]) -> dict | None:
    """The order with the lines that had landed when they first added up to its total;
    None while they don't."""
    order = first.get(None)
    if order is None:
        return None
    _, landed, _, _, customer, _, total, created = order
    lines = sorted((row for key, row in first.items() if key is not None), key=lambda row: row[1])
    amount = 0
    for at, (_, line_landed, _, _, _, quantity, price) in enumerate(lines):
        amount += (quantity or 0) * (price or 0)
        released = max(landed, line_landed)
        if at + 1 < len(lines) and max(landed, lines[at + 1][1]) == released:
            continue  # the next line is there by the same time
        if amount == total:
            names = ("line_id", "product_id", "quantity", "price_cents")
            return {
                "id": order_id, "customer_id": customer, "total_cents": total, "created_at": created,
                "released_at": released,
                "lines": [dict(zip(names, (row[0], *row[4:]), strict=True)) for row in sorted(lines[: at + 1], key=lambda r: r[0])],
            }
    return None


def _on_orders(
    key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    released, kept = json.loads(state.get[0]) if state.exists else ([], [])
    before, waiting = set(released), dict(kept)
    landed: dict[int, list[list]] = {}
    for batch in batches:
        for order_id, row in zip(batch["order_id"].tolist(), batch["row"], strict=True):
            if order_id not in before:
                landed.setdefault(order_id, []).append(list(json.loads(row).values()))
    found = []
    for order_id, rows in landed.items():
        first = _first_inserts(waiting.pop(order_id, []) + rows)
        if order := release(order_id, first):
            found.append(json.dumps(order))
            released.append(order_id)
        else:
            waiting[order_id] = list(first.values())
    if landed:
        state.update((json.dumps([released, list(waiting.items())]),))
    if found:
        yield pd.DataFrame({"release": found})


def complete_orders(orders_raw: DataFrame, order_items_raw: DataFrame) -> DataFrame:
    """Stream of orders that became complete, from the streams of both change logs.

    Lines without a quantity or price add nothing to the amount. Orders without a total,
    and lines without an order, are never released."""
    orders = _inserts(
        orders_raw, "id", F.lit(None),
        [F.col("customer_id"), F.col("status"), F.col("total_cents"), _micros("created_at")],
    )
    lines = _inserts(
        order_items_raw, "order_id", F.col("id"), [F.col("product_id"), F.col("quantity"), F.col("price_cents")]
    )
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")
    released = orders.unionByName(lines).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _on_orders, "release string", "orders string", "append", GroupStateTimeout.NoTimeout
    )
    order = released.select(F.from_json("release", _RELEASE).alias("o")).select("o.*")
    return order.select(
        "id", "customer_id", "total_cents", times.from_epoch_us(F.col("created_at")).alias("created_at"),
        times.from_epoch_us(F.col("released_at")).alias("released_at"), "lines",
    )


def start_releases(
    orders_raw: DataFrame, order_items_raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append complete orders to the table under ``path`` as they come."""
    writer = complete_orders(orders_raw, order_items_raw).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
