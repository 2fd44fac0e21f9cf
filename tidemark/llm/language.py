"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into
one vector: the first letter's, rotated twice, times the second's, rotated once,
times the third's. The sum of a text's bound vectors is its profile, the sum over all
texts of a language is that language's prototype, and a text belongs to the language
whose prototype has the largest cosine with its profile.

Profiles of any alphabet have the same size, and prototypes are plain sums, so Spark
adds them up over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import random_numbers

SIZE = 1024
SEED = 4
GAP = 0  # letter code of everything between words
TEXTS_AT_ONCE = 1 << 20  # characters
NO_LANGUAGE = "und"
# Smallest cosine with a known language. In ten words of other languages or random letters it was
# at most 0.14. Short texts have few trigrams and lower cosines: up to WHOLE_CHARS characters
# the limit grows with the length.
LEAST = 0.15
WHOLE_CHARS = 32


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    surrogates = range(0xD800, 0xE000)
    return np.array([i not in surrogates and chr(i).isalpha() for i in range(0x110000)])


@lru_cache(maxsize=1 << 12)
def _letter_vector(code: int) -> np.ndarray:
    bits = random_numbers(SIZE // 64, SEED + (code << 8)).astype("<u8").view(np.uint8)
    return (np.unpackbits(bits).astype(np.int8) * 2 - 1).astype(np.float32)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters used, and for every trigram with a letter in the middle its text and
    its three letters' places among them, as one number."""
    lowered = [f" {(t or '').lower()} " for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    chars = np.where(_is_letter()[chars], chars, GAP)
    kept = np.ones(chars.size, dtype=bool)
    # One gap between two words, and at both ends of every text.
    kept[1:] = (chars[1:] != GAP) | (chars[:-1] != GAP) | (owner[1:] != owner[:-1])
    chars, owner = chars[kept], owner[kept]
    present = np.zeros(0x110000, dtype=np.int64)
    present[chars] = 1
    letters = np.flatnonzero(present)
    present[letters] = np.arange(letters.size)
    codes = present[chars]
    whole = (chars[1:-1] != GAP) & (owner[:-2] == owner[2:])
    grams = (codes[:-2] * letters.size + codes[1:-1]) * letters.size + codes[2:]
    return letters, owner[1:-1][whole], grams[whole]


def _bound(letters: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The vectors of distinct trigrams, a row each."""
    vectors = np.stack([_letter_vector(int(c)) for c in letters])
    first, rest = np.divmod(grams, letters.size**2)
    second, third = np.divmod(rest, letters.size)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def profiles(texts: list[str | None]) -> np.ndarray:
    """The bundled trigram vectors of every text: a row of zeros without letters."""
    out = np.zeros((len(texts), SIZE), dtype=np.float32)
    letters, owner, grams = _trigrams(texts)
    distinct, place = np.unique(grams, return_inverse=True)
    for at in range(0, distinct.size, 1 << 13):  # keeps the count table small for any script
        block = distinct[at : at + (1 << 13)]
        inside = (place >= at) & (place < at + block.size)
        rows, own = np.unique(owner[inside], return_inverse=True)
        cells = own * block.size + place[inside] - at
        counts = np.bincount(cells, minlength=rows.size * block.size)
        counts = counts.reshape(rows.size, block.size).astype(np.float32)
        out[rows] += counts @ _bound(letters, block)
    return out


def _in_turns(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Lists of texts with a bounded number of characters; a longer text is alone."""
    turn, size = [], 0
    for text in texts:
        if turn and size + len(text or "") > TEXTS_AT_ONCE:
            yield turn
            turn, size = [], 0
        turn.append(text)
        size += len(text or "")
    if turn:
        yield turn


@dataclass(frozen=True)
class Prototypes:
    languages: tuple[str, ...]
    vectors: np.ndarray  # a unit row per language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of every text, and the cosine (0 if negative)."""
        found = profiles(texts)
        length = np.sqrt((found.astype("f8") ** 2).sum(axis=1))
        if not self.languages:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        near = found.astype("f8") @ self.vectors.T / np.maximum(length, 1e-9)[:, None]
        best = near.argmax(axis=1)
        names = [
            self.languages[b] if n else NO_LANGUAGE for b, n in zip(best, length, strict=True)
        ]
        return names, np.clip(near[np.arange(len(texts)), best], 0, 1) * (length > 0)


def learn_prototypes(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Prototypes:
    """One prototype per language, from every row whose language is not null.

    Tasks bundle their texts per language, and Spark adds the bundles up by component,
    so the driver receives one vector per language.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby(batch.columns[0], sort=False):
                for turn in _in_turns(texts.iloc[:, 1].tolist()):
                    letters, _, grams = _trigrams(turn)
                    distinct, counts = np.unique(grams, return_counts=True)
                    own = sums.setdefault(name, np.zeros(SIZE))
                    for at in range(0, distinct.size, 1 << 13):
                        part = slice(at, at + (1 << 13))
                        own += counts[part] @ _bound(letters, distinct[part])
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
    parts = rows.mapInPandas(bundle, "lang string, bundle array<double>")
    summed = (
        parts.select("lang", F.posexplode("bundle").alias("i", "x"))
        .groupBy("lang", "i")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("xs"))
        .select("lang", F.transform("xs", lambda e: e["x"]).alias("xs"))
    )
    found = sorted((r["lang"], np.array(r["xs"])) for r in summed.collect())
    found = [(name, v / np.linalg.norm(v)) for name, v in found if v.any()]
    return Prototypes(tuple(n for n, _ in found), np.array([v for _, v in found]))


def identify_language(text: Column, prototypes: Prototypes) -> Column:
    """Struct of ``lang_pred`` and ``score`` (cosine, 0 to 1) for every whole text;
    ``und`` and 0 for null texts and texts without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for turn in _in_turns(texts.tolist()):
                name, score = prototypes.predict(turn)
                names += name
                scores.append(score)
            yield pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores or [[]])})

    return identify(text)


def drop_unidentified(
    docs: DataFrame, prototypes: Prototypes, least: float = LEAST, text_col: str = "text"
) -> DataFrame:
    """The documents in one of the known languages, all columns unchanged. A text goes
    if it has no letters, or if its cosine with the nearest language is under ``least``;
    for texts shorter than WHOLE_CHARS characters, under the same part of ``least``."""
    found = identify_language(F.col(text_col), prototypes)
    scored = docs.select(F.struct("*").alias("row"), found.alias("found"))
    part = F.least(F.char_length(F.col("row")[text_col]) / WHOLE_CHARS, F.lit(1.0))
    fits = (F.col("found.lang_pred") != NO_LANGUAGE) & (F.col("found.score") >= least * part)
    return scored.where(fits).select("row.*")
