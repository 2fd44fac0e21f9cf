"""Current state from change logs.

A raw table is an append-only log of row changes. Its current state is, per key,
the change with the highest log sequence number (LSN). Two delete policies exist:

* ``"ignore"`` drops delete changes before ranking, so a deleted key keeps its
  last live version (the long-standing behaviour of the shop's cleaned layer);
* ``"apply"`` ranks deletes too and removes keys whose winning change is a delete.

Ranking is a window partitioned by key, so the shuffle is on the (unique,
unskewed) entity key, and Spark's group-limit optimisation keeps only each
partition's top row per key before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IGNORE = "ignore"
APPLY = "apply"


# Columns that never break ties: the ranking keys themselves and the commit time.
_NOT_TIE_BREAKERS = ("_event_ts", "_ingested_at", "_source_ts_day", "_topic", "_partition", "_offset")


def tie_breakers(columns: list[str], key: str, order: str) -> list[str]:
    """Remaining columns, in stored order, that settle exact ranking ties.

    Exact ties are copies of one change in a clean log; in a damaged log they
    may differ, and the copy with more non-NULL values (then the larger values)
    wins, so the result never depends on file order."""
    skip = {key, order, *_NOT_TIE_BREAKERS}
    return [c for c in columns if c not in skip]


def _ranking(order: str, deletes: str, ties: list[str]) -> list[Column]:
    lsn = F.col(order)
    keys = [lsn.desc_nulls_last()]
    if deletes == APPLY:
        # A delete without an LSN only wins a group that holds nothing else.
        keys.append(
            F.when(lsn.isNull() & (F.col("_op") == "d"), F.lit(0)).otherwise(F.lit(1)).desc()
        )
    keys.append(F.col("_event_ts").desc_nulls_last())
    keys.extend(F.col(c).desc_nulls_last() for c in ties)
    return keys


def latest_by_key(
    raw: DataFrame,
    key: str = "id",
    order: str = "_source_lsn",
    deletes: str = IGNORE,
    keep: list[str] | None = None,
) -> DataFrame:
    """The winning change per key.

    Rows with a NULL ``_op`` never count. With ``deletes="ignore"`` delete
    changes are dropped first; with ``"apply"`` they compete and a key whose
    winner is a delete disappears. NULL keys form one group, NULL LSNs rank
    lowest, equal LSNs go to the later ``_event_ts``. Replaying or reordering
    input rows never changes the result.

    All raw columns are kept unless ``keep`` names the source columns wanted
    besides the key and ranking columns; then only those are read (so the scan
    prunes the rest) and they alone settle exact ties, which gives the same
    values as settling them over every column, because stored source columns
    precede the metadata ones.
    """
    if deletes not in (IGNORE, APPLY):
        raise ValueError(f"deletes must be {IGNORE!r} or {APPLY!r}, not {deletes!r}")
    if keep is not None:
        raw = raw.select(key, *keep, "_op", order, "_event_ts")
    if deletes == IGNORE:
        live = raw.where(F.col("_op") != "d")
    else:
        live = raw.where(F.col("_op").isNotNull())
    ties = tie_breakers(raw.columns, key, order)
    w = Window.partitionBy(key).orderBy(*_ranking(order, deletes, ties))
    ranked = live.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    if deletes == APPLY:
        ranked = ranked.where(F.col("_op") != "d")
    return ranked.drop("_rank")


def usd(cents: Column) -> Column:
    """Dollars from integer cents, as a double."""
    return cents / F.lit(100.0)


def cleaned_orders(orders_raw: DataFrame, deletes: str = IGNORE) -> DataFrame:
    """Current orders: id, customer_id, status, total_cents, total_usd,
    created_at, _source_lsn and last_updated (the winner's capture time)."""
    kept = ["customer_id", "status", "total_cents", "created_at"]
    return latest_by_key(orders_raw, deletes=deletes, keep=kept).select(
        "id",
        "customer_id",
        "status",
        "total_cents",
        usd(F.col("total_cents")).alias("total_usd"),
        "created_at",
        "_source_lsn",
        F.col("_event_ts").alias("last_updated"),
    )


def orders_with_cancellation(orders_raw: DataFrame) -> DataFrame:
    """Current orders with deletes ignored (id, total_cents, created_at), and whether the
    latest change of each is a delete (``cancelled``).

    Both winners of an order come from one aggregation, so the log is shuffled once. The
    greatest struct is the row that ``latest_by_key`` ranks first."""
    kept = ["customer_id", "status", "total_cents", "created_at", "_op"]
    is_delete = F.col("_op") == "d"
    has_place = ~(F.col("_source_lsn").isNull() & is_delete)
    live = F.struct("_source_lsn", "_event_ts", *kept)
    latest = F.struct("_source_lsn", has_place.alias("_has_place"), "_event_ts", *kept)
    winners = orders_raw.where(F.col("_op").isNotNull()).groupBy("id").agg(
        F.max(F.when(~is_delete, live)).alias("_live"), F.max(latest).alias("_latest")
    )
    return winners.where(F.col("_live").isNotNull()).select(
        "id", "_live.total_cents", "_live.created_at", (F.col("_latest._op") == "d").alias("cancelled")
    )


def cleaned_customers(customers_raw: DataFrame, deletes: str = IGNORE) -> DataFrame:
    """Current customers: id, name, email, city, created_at, _source_lsn, last_updated."""
    kept = ["name", "email", "city", "created_at"]
    return latest_by_key(customers_raw, deletes=deletes, keep=kept).select(
        "id",
        "name",
        "email",
        "city",
        "created_at",
        "_source_lsn",
        F.col("_event_ts").alias("last_updated"),
    )


def current_products(products_raw: DataFrame, deletes: str = IGNORE) -> DataFrame:
    """Current products: id, sku, name, category, price_cents, _source_lsn."""
    kept = ["sku", "name", "category", "price_cents"]
    return latest_by_key(products_raw, deletes=deletes, keep=kept).select(
        "id", "sku", "name", "category", "price_cents", "_source_lsn"
    )


def current_order_items(order_items_raw: DataFrame, deletes: str = IGNORE) -> DataFrame:
    """Current order lines: id, order_id, product_id, quantity, price_cents, _source_lsn."""
    kept = ["order_id", "product_id", "quantity", "price_cents"]
    return latest_by_key(order_items_raw, deletes=deletes, keep=kept).select(
        "id", "order_id", "product_id", "quantity", "price_cents", "_source_lsn"
    )


def high_water(state: DataFrame, order: str = "_source_lsn") -> Column:
    """Largest LSN held by a built state, 0 when it holds none, as a literal."""
    value = state.agg(F.max(order)).first()[0]
    return F.lit(0 if value is None else int(value)).cast("bigint")


def high_water_of_log(raw: DataFrame) -> Column:
    """The high water of the state that a change log builds with deletes ignored: its
    largest non-delete LSN, found without ranking the log."""
    return high_water(raw.where(F.col("_op") != "d"))


def changes_after_high_water(raw: DataFrame, state: DataFrame) -> DataFrame:
    """Non-delete changes whose LSN lies above the state's high water.

    This is the classic incremental filter: it is cheap (one scalar, then a
    pushed-down range filter) but a late change whose LSN is below the high
    water is left out by definition. ``merge_changes`` has no such gap.
    """
    return changes_above(raw, high_water(state))


def changes_above(raw: DataFrame, lsn: Column) -> DataFrame:
    """Non-delete changes with an LSN above the given one."""
    return raw.where((F.col("_op") != "d") & (F.col("_source_lsn") > lsn))


def merge_changes(
    state_raw: DataFrame, changes: DataFrame, key: str = "id", deletes: str = IGNORE
) -> DataFrame:
    """Upsert changes into state; equal to rebuilding from all changes.

    ``state_raw`` holds the stored winning change per key with raw columns (the
    output of ``latest_by_key``). Only keys that the changes touch are ranked
    again, among their stored version and the new changes, so a late change
    with a lower LSN loses and a repeat changes nothing; every other key passes
    through an anti-join. When the set of touched keys is small (one
    micro-batch), adaptive execution broadcasts it and the stored state is
    never shuffled. In ``"apply"`` mode the state keeps delete winners (see
    ``latest_state_with_tombstones``) so that an older change arriving late
    cannot revive a deleted key.
    """
    changes = changes.select(*state_raw.columns)
    touched = changes.select(F.col(key).alias("_touched")).distinct()
    same_key = state_raw[key].eqNullSafe(touched["_touched"])
    untouched = state_raw.join(touched, same_key, "left_anti")
    contested = state_raw.join(touched, same_key, "left_semi").unionByName(changes)
    if deletes == IGNORE:
        winners = latest_by_key(contested, key=key, deletes=IGNORE)
    else:
        winners = latest_state_with_tombstones(contested, key=key)
    return untouched.unionByName(winners.select(*state_raw.columns))


def latest_state_with_tombstones(raw: DataFrame, key: str = "id") -> DataFrame:
    """Winning change per key with delete winners kept, for incremental state
    under real deletion; hide them with ``where(_op != 'd')`` on read."""
    live = raw.where(F.col("_op").isNotNull())
    ties = tie_breakers(raw.columns, key, "_source_lsn")
    w = Window.partitionBy(key).orderBy(*_ranking("_source_lsn", APPLY, ties))
    return live.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def orders_view(state_raw: DataFrame) -> DataFrame:
    """Project a raw-column order state to the cleaned orders layout."""
    return state_raw.where(F.col("_op") != "d").select(
        "id",
        "customer_id",
        "status",
        "total_cents",
        usd(F.col("total_cents")).alias("total_usd"),
        "created_at",
        "_source_lsn",
        F.col("_event_ts").alias("last_updated"),
    )


def status_spans(orders_raw: DataFrame) -> DataFrame:
    """The status history of every order: one row per status an order reached,
    with the source time of the first change that set it (``entered_at``) and
    the time the order first reached its next status (``left_at``, NULL while
    it is still the latest).

    Only insert, snapshot and update changes with a key and an LSN count; the
    order of statuses is the LSN of their first change. The first entry of each
    (order, status) is found by aggregation, which collapses replays and any
    number of changes of one order before the shuffle; the window that links a
    status to the next one then sees only one row per status reached, so even
    an order holding a large share of all changes never loads one task."""
    changes = orders_raw.where(
        F.col("_op").isin("r", "c", "u") & F.col("id").isNotNull() & F.col("_source_lsn").isNotNull()
    )
    first_entry = F.min(F.struct(F.col("_source_lsn"), F.col("_event_ts"), F.col("_source_ts")))
    firsts = changes.groupBy("id", "status").agg(first_entry.alias("_first"))
    by_entry = Window.partitionBy("id").orderBy(F.col("_first").asc(), F.col("status").asc_nulls_first())
    return firsts.select(
        "id",
        "status",
        F.col("_first._source_ts").alias("entered_at"),
        F.lead("_first._source_ts").over(by_entry).alias("left_at"),
    )
