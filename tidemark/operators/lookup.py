"""Joins to a table of unique keys that survive very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than one row in HOT_SHARE, so at most HOT_SHARE keys are.
HOT_SHARE = 1000


def hot_keys(rows: DataFrame, key: str) -> list:
    """The keys that each hold more than one row in ``HOT_SHARE``, never more than
    ``HOT_SHARE`` of them. Counted with partial sums, so no task sees a whole key."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = rows.count()
    return [r[0] for r in counts.where(F.col("count") * HOT_SHARE > total).collect()]


def lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """``rows`` with the columns of the row of ``table`` whose ``table_key`` equals
    ``key``, NULL where there is none. ``table_key`` itself is dropped.

    ``table`` holds no key twice. Its rows for hot keys are broadcast, which is at most
    ``HOT_SHARE`` rows; all others meet in an ordinary join. NULL keys match nothing and
    are not shuffled. ``rows`` is read up to four times, so store it if it is costly.
    """
    hot = hot_keys(rows, key)
    few = F.col(key).isNull() | F.col(key).isin(hot)
    popular = table.where(F.col(table_key).isin(hot))
    near = rows.where(few).join(F.broadcast(popular), F.col(key) == F.col(table_key), "left")
    rest = rows.where(~few).join(table, F.col(key) == F.col(table_key), "left")
    return near.unionByName(rest).drop(table_key)
