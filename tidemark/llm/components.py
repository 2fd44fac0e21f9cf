"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import store


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.inline(ends))


def _point_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours ``b`` of every node ``a`` to the smallest node around ``a``."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = links.join(smallest, "a")
    if larger_only:
        found = near.where(F.col("b") > F.col("a")).select("b", "low")
    else:
        members = F.array("a", "b")
        found = near.select(F.explode(members).alias("b"), "low")
    return found.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) for every ``node`` that an edge touches.

    ``edges`` has two comparable columns ``a`` and ``b``; direction, repeats and
    loops don't matter, and edges with a null end are ignored. Each round links
    the larger neighbours of every node to the smallest one around it, then the
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest path. A node with very many neighbours is no problem, as only minima
    are computed per node.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    now = edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    now = store(now, "component-links")
    seen = None
    while True:
        mark = now.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        wide = _point_to_smallest(_both_ways(now), larger_only=True)
        now = store(_point_to_smallest(wide, larger_only=False), "component-links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
