"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed; of every WINDOW hashes in a row the smallest
is kept, the rightmost one if several are equal, together with its position. Two
texts that share GUARANTEED characters in a row therefore share a fingerprint hash,
wherever the passage stands, and the positions show where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.hashing import U64, mix

# Short enough that three quarters of a text of 20 characters share a hash with it.
GRAM = 8  # a power of two
WINDOW = 8  # a power of two
GUARANTEED = GRAM + WINDOW - 1
BASE = np.array([0x9E3779B97F4A7C15], dtype=U64)
LOW = U64(0xFFFFFFFF)


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions (in characters) of a whole text's fingerprint,
    in the order of the text. A text shorter than a run is hashed as one run; empty
    and null texts have no fingerprint."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not codes.size:
        return np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
    if codes.size < GRAM:
        codes = np.concatenate((codes, np.zeros(GRAM - codes.size, dtype="<u4")))
    grams, factor, span = codes.astype(U64) + U64(1), BASE, 1
    while span < GRAM:  # hashes of twice as long runs from two neighbours
        grams = grams[:-span] * factor + grams[span:]
        factor, span = factor * factor, 2 * span
    # Hash above, distance from the end below: equal hashes leave the rightmost one.
    lowest = (mix(grams) & ~LOW) | (LOW - np.arange(grams.size, dtype=U64))
    span = 1
    while span < WINDOW and lowest.size > span:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < WINDOW:
        lowest = lowest.min(keepdims=True)
    kept = lowest[np.concatenate(([True], lowest[1:] != lowest[:-1]))]
    return (kept >> U64(32)).astype(np.uint32), (LOW - (kept & LOW)).astype(np.int64)


def as_hex(hashes: np.ndarray) -> str:
    """Hashes as text, eight hex digits each."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """Struct of ``hashes`` (eight hex digits each, in the order of the text) and
    ``positions``; empty for null and empty texts. Equal texts have equal ones."""

    @F.pandas_udf("hashes string, positions array<int>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [winnow(t) for t in texts]
            yield pd.DataFrame({
                "hashes": pd.Series([as_hex(h) for h, _ in found], dtype=object),
                "positions": pd.Series([p.astype("i4") for _, p in found], dtype=object),
            })

    return find(text)


def _distinct(hashes: str | None) -> np.ndarray:
    return np.unique(np.frombuffer(bytes.fromhex(hashes or ""), dtype=">u4"))


def common_share(one: str | None, other: str | None) -> float:
    """Twice the hashes in both fingerprints by the sum of both; 1 for two empty ones."""
    both = np.sort(np.concatenate((_distinct(one), _distinct(other))))
    common = np.count_nonzero(both[1:] == both[:-1])
    return 2 * common / both.size if both.size else 1.0


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1: twice the
    common ones by the sum of both. Two empty fingerprints are alike."""

    @F.pandas_udf("double")
    def compare(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in pairs:
            yield pd.Series([common_share(a, b) for a, b in zip(left, right, strict=True)], dtype="f8")

    return compare(one, other)
