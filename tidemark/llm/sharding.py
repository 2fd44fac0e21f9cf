"""Assign rows to shards with a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards. A row descends from the root: at
every node each child draws a number from the row's key and the child's name, scaled
by the child's weight, and the smallest draw wins. Children win in proportion to their
weights, and a draw depends on nothing but key, name and weight. So a changed weight
moves rows only into or out of the subtrees whose weights changed, and a new region
takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import number_rows


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree, with the share of rows it should take."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_cluster(regions: int, racks: int, shards: int) -> list[Shard]:
    """A cluster of equal shards, numbered from 0 through racks and regions."""
    return [
        Shard(f"region{r}", f"rack{k}", (r * racks + k) * shards + s)
        for r in range(regions) for k in range(racks) for s in range(shards)
    ]


def grown(cluster: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The cluster with one more shard, in a region of its own: no other subtree's
    weight changes, so no row moves between the shards that are already there."""
    number = max((s.number for s in cluster), default=-1) + 1
    return [*cluster, Shard(f"region-of-{number}", "rack0", number, weight)]


def _children(cluster: Sequence[Shard]) -> dict[str, dict[str, float]]:
    """Weight of every child by its name, for every inner node."""
    tree: dict[str, dict[str, float]] = {}
    for s in cluster:
        path = ["", s.region, f"{s.region}/{s.rack}", str(s.number)]
        for parent, child in zip(path, path[1:], strict=False):
            own = tree.setdefault(parent, {})
            own[child] = own.get(child, 0.0) + s.weight
    return tree


def shard_of(key: Column, cluster: Sequence[Shard]) -> Column:
    """Shard number of a key. Equal keys, and all null keys, share a shard."""
    entries = []
    for parent, children in _children(cluster).items():
        options = [
            F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight"))
            for c, w in sorted(children.items()) if w > 0
        ]
        entries += [F.lit(parent), F.array(*options)]
    tree = F.create_map(*entries)

    def draw(child: Column) -> Column:
        # 53 hash bits as a number between 0 and 1, ends excluded.
        part = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(part) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["name"]
    return node.cast("int")


def assign_shards(
    df: DataFrame, key_col: str, cluster: Sequence[Shard], shard_col: str = "shard",
    slot_col: str = "slot",
) -> DataFrame:
    """Add each row's shard and its slot there: 0, 1, 2, ... without gaps.

    Repeated rows get slots of their own. Columns of these names are replaced.
    """
    placed = df.drop(slot_col).withColumn(shard_col, shard_of(F.col(key_col), cluster))
    others = [c for c, kind in placed.dtypes if c not in (key_col, shard_col) and "map<" not in kind]
    return number_rows(placed, [shard_col], [key_col, *others], slot_col)


def write_shards(df: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write rows as Parquet, a folder per shard; large shards get several files."""
    df.repartition(shard_col, F.pmod(F.xxhash64(*df.columns), F.lit(64))).write.partitionBy(
        shard_col
    ).parquet(path)
