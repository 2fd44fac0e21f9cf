"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Minima of many hash functions over that
set agree between two documents as often as their sets overlap. Bands of minima
bring candidates together; of every minimum only the low bits are kept and packed,
and counting equal ones, corrected for chance, estimates the similarity of two
candidates. Pairs that may reach the threshold are then confirmed on full sets.

No group is ever expanded into pairs of rows. Documents with equal sets count once,
buckets with the same members are compared once, and a task that compares a bucket
returns at most one link per member. Large buckets are split into parts, and every
two parts meet in a task of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import store, whole_groups
from tidemark.llm.components import components
from tidemark.llm.hashing import U64, mix, random_numbers, word_hashes

BLANK_BYTES = (0x20, *range(0x09, 0x0E))
BITS = 4  # kept of every minimum
ROWS = 5  # minima in a band
SEED = 6
FILTER_BITS = 1 << 23  # one megabyte, whatever the size of the corpus
PART_BITS = 1 << 15  # of one bitmap in Spark


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near-duplicate.

    ``shingle_words`` words in a row form a shingle; ``percent`` is the smallest
    share of common shingles (intersection by union) that links two documents.
    ``missed`` bounds the chance that a linked pair shares no band.
    """

    shingle_words: int = 5
    percent: int = 80
    missed: float = 1e-6
    part_shingles: int = 1 << 21
    part_members: int = 4096

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.missed) / math.log(1 - (self.percent / 100) ** ROWS))

    @property
    def least_estimate(self) -> float:
        """Five standard errors under the threshold."""
        share = self.percent / 100
        return share - 5 * math.sqrt(share * (1 - share) / (self.bands * ROWS))


def _byte_values() -> np.ndarray:
    """A random number per byte, 0 for blanks; A-Z have those of a-z."""
    values = random_numbers(256, SEED) | U64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(BLANK_BYTES)] = 0
    return values


BYTE_VALUES = _byte_values()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` words. A
    text with fewer words is one shingle; one without words has none."""
    hashed = word_hashes(text or "", BYTE_VALUES)
    size = min(words, hashed.size)
    if not size:
        return hashed
    factors = random_numbers(size, SEED + size) | U64(1)
    count = hashed.size - size + 1
    found = hashed[:count] * factors[0]
    for i in range(1, size):
        found = found + hashed[i : i + count] * factors[i]
    return np.unique(mix(found))


def minima(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    factors = (random_numbers(count, SEED + 100) >> U64(32)).astype(np.uint32) | np.uint32(1)
    offsets = (random_numbers(count, SEED + 200) >> U64(32)).astype(np.uint32)
    short = (hashes >> U64(32)).astype(np.uint32)
    found = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, short.size, 2048):
        values = np.multiply.outer(factors, short[at : at + 2048])
        values += offsets[:, None]
        np.minimum(found, values.min(axis=1), out=found)
    return found


def packed_bits(found: np.ndarray) -> np.ndarray:
    """The low four bits of every minimum, two minima to a byte."""
    low = (found & np.uint32(15)).astype(np.uint8)
    low = np.append(low, np.uint8(0)) if low.size % 2 else low
    return low[::2] << 4 | low[1::2]


def estimated_similarity(one: np.ndarray, many: np.ndarray, count: int) -> np.ndarray:
    """Similarity of one packed signature to each of many: the share of equal
    values, less those that agree by chance (one in 2^BITS)."""
    differ = one ^ many
    differ |= differ >> 2
    differ |= differ >> 1
    unequal = np.bitwise_count(differ & np.uint8(0x11)).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - unequal / count - chance) / (1 - chance)


def _signatures(docs: DataFrame, rule: NearDuplicates, id_col: str, text_col: str) -> DataFrame:
    count, bands = rule.bands * ROWS, rule.bands
    band_factors = random_numbers(ROWS, SEED + 300) | U64(1)
    band_seeds = random_numbers(bands, SEED + 400)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.iloc[:, 1]:
                found = shingles(text, rule.shingle_words)
                if not found.size:
                    rows.append((0, None, None, None))
                    continue
                low = minima(found, count)
                keys = (low.reshape(bands, ROWS) * band_factors).sum(axis=1, dtype=U64)
                rows.append((
                    found.size,
                    hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    mix(keys + band_seeds).view(np.int64),
                    packed_bits(low).tobytes(),
                ))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "bits"])
            out.insert(0, "doc", batch.iloc[:, 0].to_numpy())
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(
        sign, f"doc {kind}, n_shingles long, set_id binary, bands array<long>, bits binary"
    )


def _buckets(classes: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Members of every bucket worth comparing: ``task`` names the comparison that a
    row (``doc``, ``bits``) takes part in."""
    rows = classes.select(F.explode("bands").alias("key"), "doc", "n_shingles")
    sizes = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("n_shingles").alias("weight"),
        F.bit_xor(F.xxhash64("doc")).alias("x"),
        F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"),
    )
    # Two bands often gather the very same documents: compare those once.
    once = sizes.where("members > 1").groupBy("members", "x", "y").agg(
        F.min("key").alias("key"), F.max("weight").alias("weight")
    )
    parts = F.greatest(
        F.ceil(F.col("members") / rule.part_members), F.ceil(F.col("weight") / rule.part_shingles)
    )
    part = F.pmod(F.xxhash64("doc", F.lit(2)), F.col("parts"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    return (
        rows.join(once.select("key", parts.cast("long").alias("parts")), "key")
        .select("key", "doc", part.alias("part"), meets)
        .select(
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("task"),
            "doc",
        )
    )


def link_members(
    sets: list[np.ndarray], bits: np.ndarray, rule: NearDuplicates
) -> np.ndarray:
    """For each member the first member of its group of linked ones, by full sets."""
    sizes = np.array([s.size for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    group = np.arange(len(sets))
    marked = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    for i in range(len(sets)):
        likely = estimated_similarity(bits[i], bits, rule.bands * ROWS) >= rule.least_estimate
        if not (likely & (group != group[i])).any():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        linked = likely & (100 * common >= rule.percent * (sizes[i] + sizes - common))
        joined = np.unique(group[linked])
        if joined.size > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def _links(members: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Links found by each task, at most one per member (columns ``a`` and ``b``)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in whole_groups(batches, "task"):
            if len(task) < 2:
                continue
            sets = [np.frombuffer(s, dtype=U64) for s in task["shingles"]]
            bits = np.stack([np.frombuffer(b, dtype=np.uint8) for b in task["bits"]])
            group = link_members(sets, bits, rule)
            doc = task["doc"].to_numpy()
            apart = group != np.arange(len(doc))
            if apart.any():
                yield pd.DataFrame({"a": doc[apart], "b": doc[group[apart]]})

    kind = members.schema["doc"].dataType.simpleString()
    dealt = members.repartition("task").sortWithinPartitions("task")
    return dealt.mapInPandas(compare, f"a {kind}, b {kind}")


def _perhaps_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows but for most whose key is not in ``ids``, so that the join behind it moves
    little. The ids are marked in a bitmap of FILTER_BITS, broadcast in parts; with very
    many ids it lets more rows through, which the join then drops."""

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))

    marks = ids.groupBy(F.bitmap_bucket_number(place(ids.columns[0]) + 1).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(ids.columns[0]) + 1)).alias("_bits")
    )
    placed = rows.withColumn("_place", place(key)).withColumn("_part", F.bitmap_bucket_number(F.col("_place") + 1))
    byte = F.substring("_bits", (F.col("_place") % PART_BITS / 8).cast("int") + 1, F.lit(1))
    marked = F.expr("shiftright(value, cast(_place % 8 as int)) & 1 = 1")
    near = placed.join(F.broadcast(marks), "_part").withColumn("value", F.conv(F.hex(byte), 16, 10).cast("int"))
    return near.where(marked).select(rows.columns)


def near_duplicate_groups(
    docs: DataFrame,
    rule: NearDuplicates = NearDuplicates(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns a row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id in its group) and ``kept`` (whether the row has that id).

    Null, empty and blank texts have no shingles and stay alone. Texts are compared
    whole. Rows that repeat an id are one document. Rows without an id can only
    follow an equal set of a row that has one.
    """
    signed = store(_signatures(docs, rule, id_col, text_col), "signatures")
    # Equal sets have equal signatures, so any row can stand for its class.
    classes = store(
        signed.where("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc").alias("doc"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        ),
        "signature-classes",
    )
    buckets = store(_buckets(classes.where("doc is not null"), rule), "buckets")

    def as_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, rule.shingle_words).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "shingles": found})

    kind = signed.schema["doc"].dataType.simpleString()
    wanted = buckets.select("doc").distinct()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # The join below drops sets that nobody asked for; only sets are shuffled, never texts.
    sets = _perhaps_among(texts, "doc", wanted).mapInPandas(
        as_sets, f"doc {kind}, shingles binary"
    )
    members = buckets.join(classes.select("doc", "bits"), "doc").join(sets, "doc")
    reached = components(_links(members, rule))

    named = classes.select("set_id", F.col("doc").alias("node")).join(reached, "node", "left")
    named = named.select("set_id", F.coalesce("component", "node").alias("component"))
    out = signed.select("doc", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component", "doc")
    result = out.select(
        F.col("doc").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("doc").eqNullSafe(component).alias("kept"),
    )
    return result


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicates = NearDuplicates(), id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns unchanged."""
    groups = near_duplicate_groups(docs, rule, id_col, text_col)
    return docs.join(groups.where("not kept").select(id_col), id_col, "left_anti").select(docs.columns)
