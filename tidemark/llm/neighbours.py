"""Nearest neighbours by cosine with cross-polytope hashing.

A table rotates all unit vectors at random, by sign flips and Hadamard transforms,
and files each under its nearest signed axis. A query looks into the buckets of its
nearest axes in every table. All vectors found there are compared exactly, in blocks:
a task holds part of a bucket and some of the queries that look into it, and returns
the best few per query. Queries that find too few are compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import store, whole_groups
from tidemark.llm.hashing import random_numbers

SEED = 8
AXES = 64  # of the rotated vectors, at most; more would only make emptier buckets


@dataclass(frozen=True)
class Tables:
    """``count`` hash tables, and the number of buckets that a query looks into in
    each, for vectors of up to 64 dimensions; wider ones need more (see ``looks``). More
    of either finds more of the true neighbours and compares more. The defaults suit
    vectors without clear clusters, whose neighbours are far away."""

    count: int = 8
    probes: int = 12
    block_vectors: int = 8192
    block_queries: int = 1024

    def looks(self, dimensions: int) -> int:
        """Buckets per table that a query looks into. With five more per doubling of the
        dimensions, 6000 random vectors of 64 to 1536 gave 94 percent or more of the true five."""
        return math.ceil(self.probes + 5 * max(0.0, math.log2(max(dimensions, 1) / 64)))


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random sign flips and a fast Hadamard transform, over rows
    padded with zeros to a power of two."""
    size = 1 << max(0, math.ceil(math.log2(vectors.shape[1])))
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for turn in range(3):
        out *= np.where(random_numbers(size, SEED + 3 * table + turn) >> np.uint64(63), 1.0, -1.0)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            pairs = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            out, half = pairs.reshape(len(out), size), 2 * half
        out /= math.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest signed axes of each vector, nearest first."""
    turned = rotate(vectors, table)[:, :AXES]
    return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :count]


def cosines(query: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, the same for equal rows wherever they stand."""
    lengths = np.sqrt((query * query).sum()) * np.sqrt((many * many).sum(axis=1))
    return (many * query).sum(axis=1) / lengths


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null nor zero, without null or infinite parts."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _filed(vectors: DataFrame, tables: Tables, asking: bool) -> DataFrame:
    """A row per vector, table and bucket: ``id``, ``vector``, ``bucket``. Queries have
    one for every bucket that they look into."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(rows["vector"].to_numpy()).astype("f8")
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
                for table in range(tables.count):
                    found = nearest_axes(matrix, table, tables.looks(size) if asking else 1)
                    # Vectors of different sizes never meet.
                    buckets = (size * tables.count + table) * (1 << 20) + found
                    for column in buckets.T:
                        yield rows.assign(bucket=column)

    return vectors.mapInPandas(file, "id long, vector array<double>, bucket long")


def _compared(filed: DataFrame, asked: DataFrame, k: int, tables: Tables) -> DataFrame:
    """The best ``k`` per query and task among the vectors in the same buckets:
    ``query_id``, ``vec``, ``score``."""

    def parts(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    grid = parts(filed, tables.block_vectors, "rows").join(
        parts(asked, tables.block_queries, "columns"), "bucket"
    )

    def dealt(df: DataFrame, own: str, other: str, side: int) -> DataFrame:
        """Every row once per part of the other side that it has to meet."""
        part = F.pmod(F.xxhash64("id"), F.col(own))
        meets = F.explode(F.sequence(F.lit(1).cast("long"), F.col(other)))
        own_part, met = F.col("part") + 1, F.col("met")
        cell = (own_part, met) if side == 0 else (met, own_part)
        return df.join(F.broadcast(grid), "bucket").select("*", part.alias("part"), meets.alias("met")).select(
            F.xxhash64("bucket", *cell).alias("task"), F.lit(side).alias("side"), "id", "vector"
        )

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in whole_groups(batches, "task"):
            ids, side = task["id"].to_numpy(), task["side"].to_numpy()
            if side.min() == side.max():
                continue
            matrix = np.stack(task["vector"].to_numpy())
            rows, asking = side == 0, np.flatnonzero(side == 1)
            many, names = matrix[rows], ids[rows]
            unit = many / np.sqrt((many * many).sum(axis=1, keepdims=True))
            out = []
            for block in range(0, len(asking), 256):
                turn = asking[block : block + 256]
                near = matrix[turn] / np.sqrt((matrix[turn] ** 2).sum(axis=1, keepdims=True)) @ unit.T
                for query, own in zip(turn, near, strict=True):
                    own[names == ids[query]] = -9
                    least = np.partition(own, -k)[-k] if len(own) > k else -2
                    found = np.flatnonzero((own >= least - 1e-9) & (own > -9))
                    score = cosines(matrix[query], many[found])
                    order = np.lexsort((names[found], -score))[:k]
                    out.append(pd.DataFrame({
                        "query_id": ids[query], "vec": names[found][order], "score": score[order],
                    }))
            yield pd.concat(out, ignore_index=True)

    tasks = dealt(filed, "rows", "columns", 0).union(dealt(asked, "columns", "rows", 1))
    return tasks.repartition("task").sortWithinPartitions("task").mapInPandas(
        best, "query_id long, vec long, score double"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tables: Tables = Tables(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``queries``, itself excluded:
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.

    Scores are cosines in double precision; equal ones are ranked by smaller id.
    Vectors that are null, zero or not finite take no part (see ``usable``), nor do
    rows without id. Rows that repeat an id are one vector.
    """
    def clean(df: DataFrame) -> DataFrame:
        fits = F.col(id_col).isNotNull() & usable(F.col(vector_col))
        return df.where(fits).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
        )

    filed = store(_filed(clean(vectors), tables, False), "filed-vectors")
    asked = store(_filed(clean(queries), tables, True), "filed-queries")
    found = store(_compared(filed, asked, k, tables), "found-neighbours")

    enough = found.groupBy("query_id").agg(F.count_distinct("vec").alias("n")).where(F.col("n") >= k)
    few = clean(queries).join(enough, F.col("id") == F.col("query_id"), "left_anti")
    few = store(few.withColumn("bucket", F.size("vector").cast("long")), "queries-with-few")
    if not few.isEmpty():
        everything = clean(vectors).withColumn("bucket", F.size("vector").cast("long"))
        found = found.union(_compared(everything, few, k, tables))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    distinct = found.groupBy("query_id", "vec").agg(F.max("score").alias("score"))
    return (
        distinct.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec").alias(id_col), "score")
    )
