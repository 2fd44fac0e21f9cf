"""Hard negatives: rows of another label that resemble an anchor nearly as much as its
own positives do.

Scores are exact inner products of integer vectors, by table lookups in place of
multiplications. Eight dimensions form a group. For each group a table holds the sums of
the anchor's components over all 256 subsets of the group. A candidate's components are
stored as bit planes: one byte per group and binary digit says which of the eight
components have that digit set. Looking the bytes up, shifting by the digit's place and
adding gives the whole inner product.

Anchors and candidates are dealt into parts of bounded size, and every two parts meet
once. Only the best few per anchor leave such a meeting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import store, whole_groups

GROUP = 8
PART_VECTORS = 1 << 15
PART_ANCHORS = 1 << 10
AT_ONCE = 1 << 12, 1 << 6  # vectors and anchors scored in one go, to stay in the cache
LARGEST = 1 << 24  # of a component; sums over 32,000 dimensions then fit 64 bits


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each of them gets, and the
    band for a negative's score in percent of the positive's."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables of the anchors (rows): by group and subset, a sum for every anchor."""
    count, size = anchors.shape
    wide = np.zeros((count, -(-size // GROUP) * GROUP), dtype=np.int64)
    wide[:, :size] = anchors
    groups = wide.reshape(count, -1, GROUP).transpose(1, 2, 0)
    tables = np.zeros((groups.shape[0], 1 << GROUP, count), dtype=np.int64)
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group and vector. Negative numbers are two's complements, so the
    last plane counts negatively."""
    planes = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    digits = vectors[None] >> np.arange(planes)[:, None, None] & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all vectors (columns)."""
    small = tables.astype(np.int32) if np.abs(tables).max(initial=0) * len(tables) < 1 << 31 else tables
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=np.int64)
    for place, plane in enumerate(planes):
        found = small[0][plane[0]]
        for table, subsets in zip(small[1:], plane[1:], strict=True):
            found += table[subsets]
        part = found.astype(np.int64) << place
        total += -part if place == len(planes) - 1 else part
    return total.T


def _best(values: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed values, equal ones by smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = values[places]
        places = places[own >= np.partition(own, -k)[-k]]
    return places[np.lexsort((ids[places], -values[places]))][:k]


def integer_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Columns ``id``, ``label`` and ``vector``, each component x as floor(scale * x).

    Rows with a null id, label or vector, an empty vector, or a null or non-finite
    component, are left out. Components beyond ``LARGEST`` can't be scored exactly and raise an error.
    """
    doubles = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    filled = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)
    clean = rows.where(filled & F.coalesce(finite, F.lit(False)))

    def whole(x: Column) -> Column:
        number = F.floor(x * scale)
        too_large = F.raise_error(F.lit(f"a vector component exceeds {LARGEST} / {scale}"))
        return F.when(F.abs(x * scale) <= LARGEST, number).otherwise(too_large.cast("long")).cast("int")

    vectors = clean.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(doubles, whole).alias("vector"),
    )
    # Rows that repeat an id are one row; the largest label and vector count.
    once = vectors.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
    return once.select("id", "row.*")


def _compare(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each part for every anchor and band: ``anchor``, ``band``
    (from 1), ``other`` and ``score``.

    Anchors have an array ``bands`` of lowest and highest score. Only rows with the
    anchor's label count, or only those with another one.
    """
    spark = vectors.sparkSession
    parts = max(-(-vectors.count() // PART_VECTORS), 2 * spark.sparkContext.defaultParallelism)
    turns = max(-(-anchors.count() // PART_ANCHORS), 1)

    def dealt(df: DataFrame, own: int, others: int, side: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(side)), F.lit(own)).cast("int")
        meets = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("met")
        cell = ("part", "met") if side else ("met", "part")
        bands = F.col("bands") if side else F.lit(None).cast("array<long>")
        return df.select("id", "label", "vector", bands.alias("bands"), part.alias("part"), meets).select(
            F.xxhash64(F.size("vector"), *cell).alias("task"), F.lit(side).alias("side"), "id", "label", "vector", "bands"
        )

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in whole_groups(batches, "task"):
            asking = task["side"].to_numpy() == 1
            if asking.all() or not asking.any():
                continue
            ids, labels = task["id"].to_numpy(), task["label"].to_numpy()
            matrix = np.stack(task["vector"].to_numpy()).astype(np.int64)
            names, kinds, many = ids[~asking], labels[~asking], matrix[~asking]
            blocks = [bit_planes(many[at : at + AT_ONCE[0]]) for at in range(0, len(many), AT_ONCE[0])]
            found = []
            rows = np.flatnonzero(asking)
            for at in range(0, len(rows), AT_ONCE[1]):
                turn = rows[at : at + AT_ONCE[1]]
                tables = subset_sums(matrix[turn])
                values = np.concatenate([scores(planes, tables) for planes in blocks], axis=1)
                for anchor, own in zip(turn, values, strict=True):
                    fits = (kinds == labels[anchor]) == same_label
                    fits &= names != ids[anchor]
                    bands = np.reshape(task["bands"].iloc[anchor], (-1, 2))
                    for band, (low, high) in enumerate(bands, start=1):
                        places = _best(own, names, fits & (own >= low) & (own <= high), k)
                        found += [(ids[anchor], band, names[i], own[i]) for i in places]
            yield pd.DataFrame(found, columns=["anchor", "band", "other", "score"])

    tasks = dealt(vectors, parts, turns, 0).union(dealt(anchors, turns, parts, 1))
    near = tasks.repartition("task").sortWithinPartitions("task").mapInPandas(
        best, "anchor long, band int, other long, score long"
    )
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "other")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` and ``anchors`` come from ``integer_vectors``; anchors are rows of
    ``vectors``. An anchor's positives are the highest scoring other rows with its label.
    A positive's negatives are the highest scoring rows with another label whose score
    lies within the band, limits included. Equal scores are ordered by smaller id.
    Vectors of different length never meet.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Positives without a negative have no rows.
    """
    vectors, anchors = store(vectors, "integer-vectors"), store(anchors, "anchors")
    any_score = F.array(F.lit(-(1 << 63)).cast("long"), F.lit((1 << 63) - 1).cast("long"))
    positives = _compare(vectors, anchors.withColumn("bands", any_score), mining.positives, True)
    positives = store(positives.select("anchor", "rank", "other", "score"), "positives")

    def percent(share: int) -> Column:
        return F.col("score") * share

    def whole(hundredfold: Column) -> Column:
        """A hundredth, rounded down."""
        return ((hundredfold - F.pmod(hundredfold, F.lit(100))) / 100).cast("long")

    limits = F.struct("rank", (-whole(-percent(mining.least_percent))).alias("low"), whole(percent(mining.most_percent)).alias("high"))
    bands = positives.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(limits)).alias("limits"))
    bands = bands.select("id", F.flatten(F.transform("limits", lambda b: F.array(b["low"], b["high"]))).alias("bands"))
    negatives = _compare(vectors, anchors.join(bands, "id"), mining.negatives, False)
    chosen = positives.select(
        "anchor", F.col("rank").alias("band"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(chosen, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
