"""Toxicity scores from subword-bag embeddings.

A word is the mean of the embeddings of its character n-grams, so a misspelled or
unseen word shares most of its vector with those it resembles. A passage of a few
words is the mean of its words, and a linear softmax over that mean says how likely
the passage is toxic. Embeddings and softmax are trained together. A document is as
toxic as its worst passage; a long clean text around an insult doesn't hide it.

Only documents carry labels. Training therefore starts with every passage of a toxic
document as an example, then leans on those that look toxic by then, so that every
insult in a document is learned and not only its worst. Clean documents teach with all
their passages, and most with the one that looks worst.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.memory import Memory, for_process

BUCKETS = 1 << 18
NGRAMS = (3, 4, 5, 6)
PASSAGE = 2  # words; short, as a single word makes a text toxic
DECAY = 1e-5  # pull of unneeded embeddings towards zero
FEW_DECAY = 3e-3  # the same, shared among the toxic examples; rules if there are few
SIGNS = string.punctuation + "«»“”„‘’–—…¡¿"


def word_features(word: str) -> list[int]:
    """Hash buckets of the word's character n-grams, with marks at both ends."""
    marked = f"<{word}>"
    size = len(marked)
    grams = {marked[i : i + n] for n in NGRAMS for i in range(size - n + 1)}
    grams.add(marked)
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in grams]


def words_of(text: str | None) -> list[str]:
    """Lower-case words without signs at their ends, in order."""
    return [w for w in (w.strip(SIGNS) for w in (text or "").lower().split()) if w]


def _passage_starts(count: int) -> np.ndarray:
    """Passages of equal length; a short rest joins the last one."""
    return np.arange(0, max(count - PASSAGE // 2, 1), PASSAGE)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, folded into one number per n-gram bucket: the embedding's
    product with the softmax weights. ``bias`` is the log-odds of a wordless text."""

    grams: np.ndarray
    bias: float


def train(
    texts: list[str | None], toxic: list[int], size: int = 8, steps: int = 80, seed: int = 1
) -> ToxicityModel:
    """Fit embeddings and softmax by gradient descent on whole labelled texts.

    Both classes weigh the same. The gradients of all embeddings in a passage point
    the same way, so one number per passage and n-gram carries them.
    """
    ids: dict[str, int] = {}
    words, starts, owner = array("i"), array("q"), array("i")
    for doc, text in enumerate(texts):
        own = [ids.setdefault(w, len(ids)) for w in words_of(text)]
        if own:
            begin = len(words)
            found = _passage_starts(len(own))
            starts.extend((begin + found).tolist())
            owner.extend([doc] * len(found))
            words.extend(own)
    label = np.asarray(toxic, dtype=float)
    if not words or label.min() == label.max():
        rate = (label.sum() + 1) / (label.size + 2)
        return ToxicityModel(np.zeros(BUCKETS, dtype="f4"), float(np.log(rate / (1 - rate))))
    numbers, sizes = array("i"), array("i")
    for word in ids:
        found = word_features(word)
        numbers.extend(found)
        sizes.append(len(found))
    counts = np.asarray(sizes, dtype=np.int64)
    buckets, flat = np.unique(np.asarray(numbers), return_inverse=True)
    at = np.concatenate(([0], np.cumsum(counts)[:-1]))
    words, starts, owner = np.asarray(words), np.asarray(starts), np.asarray(owner)
    lengths = np.diff(starts, append=words.size)
    passage_of = np.repeat(np.arange(starts.size), lengths)
    passage_label = label[owner]
    docs_from = np.flatnonzero(np.diff(owner, prepend=-1))
    passages = np.diff(docs_from, append=owner.size)
    even = 1 / np.repeat(passages, passages)

    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.01, (buckets.size, size))
    weigh = random.normal(0, 1.0, size)
    bias = 0.0
    decay = max(DECAY, FEW_DECAY / label.sum())
    state = [np.zeros_like(embed), np.zeros_like(weigh), 0.0]
    for step in range(steps):
        gram = embed @ weigh
        by_word = np.add.reduceat(gram[flat], at) / counts
        odds = np.add.reduceat(by_word[words], starts) / lengths + bias
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        weight = even.copy()
        if step >= steps // 4:
            # Steep, as a toxic document has far more clean passages than toxic ones.
            steep = chance**4
            toxic_looking = steep / np.repeat(np.add.reduceat(steep, docs_from), passages)
            worst = odds == np.repeat(np.maximum.reduceat(odds, docs_from), passages)
            weight = np.where(passage_label == 1, toxic_looking, even + 3 * worst)
        for kind in (0, 1):
            weight[passage_label == kind] /= max(weight[passage_label == kind].sum(), 1)
        error = weight * (chance - passage_label)
        per_word = np.bincount(words, (error / lengths)[passage_of], minlength=len(ids)) / counts
        per_gram = np.bincount(flat, np.repeat(per_word, counts), minlength=buckets.size)
        slopes = [np.outer(per_gram, weigh) + decay * embed, per_gram @ embed, error.sum()]
        # Adagrad: rare n-grams take as long steps as frequent ones.
        state = [s + g * g for s, g in zip(state, slopes, strict=True)]
        embed -= 0.5 * slopes[0] / np.sqrt(state[0] + 1e-16)
        weigh -= 0.1 * slopes[1] / np.sqrt(state[1] + 1e-16)
        bias -= 0.1 * slopes[2] / np.sqrt(state[2] + 1e-16)
    grams = np.zeros(BUCKETS, dtype="f4")
    grams[buckets] = embed @ weigh
    return ToxicityModel(grams, float(bias))


class Scorer:
    """Scores texts with a model and remembers the words it has seen."""

    def __init__(self, model: ToxicityModel, remembered: int = 500_000):
        self.model = model
        self.grams = model.grams.tolist()
        self.words = Memory(self._word, remembered)
        self.pieces = Memory(self._piece, remembered)

    def _word(self, word: str) -> float:
        found = word_features(word)
        return sum(map(self.grams.__getitem__, found)) / len(found)

    def _piece(self, piece: str) -> float:
        word = piece.strip(SIGNS)
        return self.words[word] if word else np.nan

    def score(self, text: str | None) -> float:
        pieces = (text or "").lower().split()
        found = np.fromiter(map(self.pieces.__getitem__, pieces), dtype="f8", count=len(pieces))
        found = found[~np.isnan(found)]
        odds = self.model.bias
        if found.size:
            starts = _passage_starts(found.size)
            sums = np.add.reduceat(found, starts)
            odds += float((sums / np.diff(starts, append=found.size)).max())
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def _scorer(grams: bytes, bias: float) -> Scorer:
    return Scorer(ToxicityModel(np.frombuffer(grams, dtype="f4"), bias))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of every whole text. Null, empty and wordless texts get the
    score of a text without evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = for_process(_scorer, model.grams.tobytes(), model.bias)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="f8")

    return score(text)


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1500,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_bytes: int = 1 << 24,
) -> ToxicityModel:
    """Train on a bounded sample: the ``per_label`` toxic and as many clean labelled
    documents whose ids hash lowest, and of these the first with ``most_bytes`` of text
    in all. Texts are used whole. Null labels are skipped; of repeated ids any row may
    be taken."""
    picked = None
    for value in (0, 1):
        own = labels.where(F.col(label_col) == value).select(id_col, F.lit(value).alias("_toxic"))
        own = own.orderBy(F.xxhash64(id_col), id_col).limit(per_label)
        picked = own if picked is None else picked.union(own)
    known = {row[0]: row[1] for row in picked.collect()}
    kind = labels.schema[id_col].dataType
    ids = docs.sparkSession.createDataFrame([(i,) for i in known], f"_id {kind.simpleString()}")
    found = docs.select(F.col(id_col).alias("_id"), text_col).join(F.broadcast(ids), "_id")
    # At most 2 * per_label rows reach this window.
    so_far = Window.orderBy(F.xxhash64("_id"), text_col).rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    found = found.withColumn("_size", F.sum(size).over(so_far)).where(F.col("_size") <= most_bytes)
    rows = sorted(found.collect(), key=lambda row: (row[0], row[1] or ""))
    return train([r[1] for r in rows], [known[r[0]] for r in rows])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, most: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """The documents that score under ``most``, all columns unchanged."""
    return docs.where(toxicity_score(F.col(text_col), model) < most)
