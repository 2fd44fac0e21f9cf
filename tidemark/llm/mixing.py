"""Mix document sources by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural mix, 0 gives every source the same weight. The exponent is found by
bisection: the smallest one whose mix is no more even than asked for and repeats no
source more often than allowed.

The mix is then drawn as permutations. A source that needs 2.3 times its documents
runs through them twice, each time in a new order, and then through the first 0.3 of
a third order, measured in tokens. The budget of all sources is spread over the same
blocks, so every block of the result has the target weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import store
from tidemark.llm.packing import token_lengths

STEPS = 32  # exponents tried at once
ROUNDS = 5  # of bisection, each in one job


@dataclass(frozen=True)
class Mix:
    """Targets of a mix.

    ``evenness`` is the entropy of the weights as a share of its maximum. ``budget``
    is the number of tokens to draw; without one, it is the smallest that uses every
    document at least once. ``most_repeats`` goes first: a budget that would repeat
    documents more often is not used up.
    """

    evenness: float = 0.95
    most_repeats: float = 2.0
    budget: int | None = None
    block_tokens: int = 1 << 20


def _find_exponent(sizes: DataFrame, mix: Mix) -> tuple[float, float]:
    """The exponent, and the passes per unit of ``share ** (exponent - 1)``.

    Every job tries evenly spaced exponents and keeps the gap in which the targets
    are first met. The driver sees sums over the sources, never the sources.
    """
    total, count, least, most = sizes.agg(
        F.sum("tokens"), F.count(F.lit(1)), F.min("tokens"), F.max("tokens")
    ).first()
    if not count:
        return 1.0, 1.0
    share = F.col("tokens") / total

    def passes(exponent: float, powers: float) -> float:
        if mix.budget is None:
            return (most / total) ** (1 - exponent)
        return mix.budget / total / powers

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        sums = sizes.agg(*[
            part
            for e in tried
            for part in (F.sum(F.pow(share, F.lit(e))), F.sum(F.pow(share, F.lit(e)) * F.log(share)))
        ]).first()
        for i, e in enumerate(tried):
            powers, logs = sums[2 * i], sums[2 * i + 1]
            entropy = math.log(powers) - e * logs / powers
            repeats = passes(e, powers) * (least / total) ** (e - 1)
            even = entropy <= mix.evenness * math.log(count) + 1e-12
            if even and repeats <= mix.most_repeats * (1 + 1e-12):
                low, high = tried[max(i - 1, 0)], e
                break
        else:
            low = high = 1.0
    powers = sizes.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    return high, min(passes(high, powers), mix.most_repeats * (least / total) ** (1 - high))


def _order(key: Column, turn: Column) -> Column:
    """Place of a document in the order of one pass, as a 64-bit number."""
    return F.xxhash64(key, turn.cast("long"))


def plan_mix(docs: DataFrame, mix: Mix, key_col: str, source_col: str, tokens: Column) -> DataFrame:
    """A row per source: ``source``, ``tokens``, ``weight``, ``passes`` (whole and
    partial ones), ``full`` (whole ones) and ``last``, the place in the order at
    which the partial pass ends (null if it has none)."""
    rows = docs.select(
        F.col(source_col).alias("source"), F.col(key_col).alias("key"), tokens.alias("n")
    )
    sizes = store(rows.groupBy("source").agg(F.sum("n").alias("tokens")), "source-sizes")
    exponent, unit = _find_exponent(sizes, mix)
    passes = F.pow(F.col("tokens") / F.col("total"), F.lit(exponent - 1)) * unit
    plan = (
        sizes.withColumn("total", F.lit(sizes.agg(F.sum("tokens")).first()[0] or 1))
        .withColumn("passes", F.round(passes, 9))
        .withColumn("full", F.floor("passes"))
        .withColumn("left", F.round((F.col("passes") - F.col("full")) * F.col("tokens")))
    )
    drawn = plan.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 1.0
    plan = plan.withColumn("weight", F.col("passes") * F.col("tokens") / drawn)

    # The last document of a partial pass: first the slice of the order in which the
    # budget runs out, from token sums per slice, then the place inside that slice.
    same = F.col("source").eqNullSafe(F.col("of"))
    part = plan.where("left > 0").select(F.col("source").alias("of"), "full", "left")
    placed = rows.join(part, same).withColumn("place", _order(F.col("key"), F.col("full")))
    placed = placed.withColumn("slice", F.shiftright("place", 48))
    so_far = Window.partitionBy("source").orderBy("slice")
    slices = placed.groupBy("source", "slice", "left").agg(F.sum("n").alias("n"))
    ends = (
        slices.withColumn("upto", F.sum("n").over(so_far))
        .where(F.col("upto") >= F.col("left"))
        .groupBy("source")
        .agg(F.min_by(F.struct("slice", (F.col("left") - F.col("upto") + F.col("n")).alias("rest")), "slice").alias("end"))
        .select(F.col("source").alias("in"), "end.slice", "end.rest")
    )
    inside = placed.drop("left").join(
        ends.withColumnRenamed("slice", "last_slice"),
        F.col("source").eqNullSafe(F.col("in")) & (F.col("slice") == F.col("last_slice")),
    )
    along = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        inside.withColumn("upto", F.sum("n").over(along))
        .groupBy("source")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("upto") >= F.col("rest"), F.col("place"))), F.max("place")
            ).alias("last")
        )
        .select(F.col("source").alias("of"), "last")
    )
    return store(
        plan.join(last, same, "left").select("source", "tokens", "weight", "passes", "full", "last"),
        "mix-plan",
    )


def with_token_counts(docs: DataFrame, vocabulary_path: str, name: str, text_col: str = "text") -> DataFrame:
    """The rows, stored, with column ``name``: their tokens and one for the end."""
    return store(docs.withColumn(name, token_lengths(F.col(text_col), vocabulary_path) + 1), "token-counts")


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    mix: Mix = Mix(),
    key_col: str = "doc_id",
    source_col: str = "source",
    draw_col: str = "draw",
) -> DataFrame:
    """The mixed documents: all input columns plus the struct ``draw``, which replaces
    a column of that name.

    ``draw`` holds ``n_tokens``, ``weight`` (of the source), ``turn`` (which pass over
    the source, from 0), ``block`` (from 0) and ``place``, the order inside a block.
    A document drawn several times has several rows. Null sources form a source of
    their own. Repeated rows stay together in every order.

    ``tokens`` counts each row's tokens, at least 1. The rows are read several times, so
    store counts that are costly to find (see ``with_token_counts``).
    """
    plan = plan_mix(docs, mix, key_col, source_col, tokens)
    drawn = plan.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 0
    blocks = max(1, math.ceil(drawn / mix.block_tokens))
    rows = docs.select(F.struct("*").alias("doc"), tokens.alias("n_tokens"))
    key, source = F.col("doc")[key_col], F.col("doc")[source_col]
    turns = F.sequence(F.lit(0).cast("long"), F.col("full"))
    place = _order(key, F.col("turn"))
    along = F.col("turn") + place / 2.0**64 + 0.5
    return (
        rows.join(plan, source.eqNullSafe(F.col("source")))
        .select("*", F.explode(turns).alias("turn"))
        .where((F.col("turn") < F.col("full")) | (place <= F.col("last")))
        .select(
            *[F.col("doc")[c].alias(c) for c in docs.columns if c != draw_col],
            F.struct(
                "n_tokens", "weight", F.col("turn").cast("int").alias("turn"),
                F.least(F.floor(along / F.col("passes") * blocks), F.lit(blocks - 1)).alias("block"),
                F.xxhash64(key, "turn", F.lit(1)).alias("place"),
            ).alias(draw_col),
        )
    )
