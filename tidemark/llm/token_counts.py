"""Token counts of byte-level BPE vocabularies by dynamic programming over prefixes.

In a byte-pair encoding, every prefix of a word has exactly one possible last
token: the one whose left neighbour would not have merged with any part of it.
So one pass over a word finds the last token and the token count of every
prefix, each from a shorter prefix. The stored counts answer "how many tokens has
this text", "how many has its first half" and "how much text fits into n tokens"
without encoding again.

Texts are split into words as the vocabulary prescribes; counts of words are
remembered per Python worker, so frequent words cost one dictionary lookup.

Null and empty texts have 0 tokens. Texts are always counted whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.memory import Memory, for_process

# How byte-level vocabularies of this family split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BLANKS = regex.compile(r"\s{2,}")
# Contractions of two letters; a prefix that ends inside one is split differently.
CONTRACTIONS = ("'re", "'ve", "'ll")
# Marks a piece of text whose count depends on what surrounds it.
IN_CONTEXT = 1 << 40
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for the 256 bytes: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Exact token counts of texts and of all their prefixes."""

    def __init__(self, vocabulary_path: str, remembered: int = 300_000):
        with open(vocabulary_path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]
                    if all(c in letters for c in t)}
        ids = spec["model"]["vocab"]
        self.tokens = {b: ids[t] for t, b in as_bytes.items()}
        self.longest = max(map(len, self.tokens))
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._adjacent = Memory(self._can_follow, remembered)
        self._words = Memory(self._count_word, remembered)
        self._pieces = Memory(self._count_piece, remembered)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts of a token at its left (0) or right (1) edge, smallest first, each
        with the rank of the merge that absorbs it."""
        if (found := self._edges.get((token, side))) is None:
            found, part, absorbed = [], token, NEVER
            while True:
                found.append((part, absorbed))
                if part not in self.parts:
                    break
                absorbed, part = self.parts[part][2], self.parts[part][side]
            found.reverse()
            self._edges[token, side] = found
        return found

    def _can_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens stay apart: no part at the inner edge of one meets
        a part of the other with which it merges before its own token absorbs it."""
        a, b = self._edge(pair[0], 1), self._edge(pair[1], 0)
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = a[i], b[j]
            # Equal merges run from left to right, so a tie on the right side merges.
            if (rank := self.ranks.get((x, y), NEVER)) < x_gone and rank <= y_gone:
                return False
            if x_gone == y_gone == NEVER:
                return True
            if x_gone <= y_gone:
                i += 1
            else:
                j += 1

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token counts of the prefixes of one word, from 0 bytes to all of them."""
        tokens, adjacent, longest = self.tokens.get, self._adjacent, self.longest
        counts, last = [0], [-1]
        for end in range(1, len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = tokens(word[start:end])
                if token is not None and (start == 0 or adjacent[last[start], token]):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return counts

    def _count_word(self, word: str) -> int:
        encoded = word.encode()
        return 1 if encoded in self.tokens else self.word_prefixes(encoded)[-1]

    def _count_plain(self, text: str) -> int:
        return sum(map(self._words.__getitem__, WORDS.findall(text)))

    def _count_any(self, text: str) -> int:
        """Count without the memory of pieces; special strings are one token each."""
        if not any(special in text for special in self.special):
            return self._count_plain(text)
        return sum(map(self._count_plain, self._special.split(text))) + len(
            self._special.findall(text)
        )

    def _count_piece(self, piece: str) -> int:
        """Count of what stands between two single spaces or line ends: `` piece``,
        or the piece alone where it begins with its line end."""
        body = piece[1:] if piece[:1] == "\n" else piece
        if not body or body[0].isspace() or body[-1].isspace():
            return IN_CONTEXT
        return self._count_any(piece if piece[0] == "\n" else " " + piece)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = text.replace("\n", " \n").split(" ")
        if not first or first[0].isspace() or first[-1].isspace():
            return self._count_any(text)
        found = sum(map(self._pieces.__getitem__, rest))
        return self._count_any(text) if found >= IN_CONTEXT else found + self._count_any(first)

    def prefixes(self, text: str | None) -> np.ndarray:
        """Exact token count of ``text[:i]`` for every i from 0 to its length."""
        counts = np.zeros(len(text or "") + 1, dtype=np.int64)
        at = before = 0
        for special in [*self._special.finditer(text or ""), None]:
            end = special.start() if special else len(text or "")
            # A prefix that ends inside a special string is ordinary text.
            plain = (text or "")[at : special.end() - 1 if special else end]
            counts[at : at + len(plain) + 1] = before + self._plain_prefixes(plain)
            before = int(counts[end]) + 1
            if special:
                at = special.end()
                counts[at] = before
        return counts

    def _plain_prefixes(self, text: str) -> np.ndarray:
        """Counts of the prefixes of a text without special strings."""
        counts = np.zeros(len(text) + 1, dtype=np.int64)
        for word in WORDS.finditer(text):
            start, end = word.span()
            counts[start : end + 1] = counts[start] + self._char_prefixes(word.group())
            if word.group() in CONTRACTIONS:
                counts[start + 2] = counts[start] + 2
        # Blanks at the end of a prefix form one word, whatever follows them.
        for blanks in BLANKS.finditer(text):
            start, end = blanks.span()
            counts[start + 1 : end + 1] = counts[start] + self._char_prefixes(blanks.group())[1:]
        return counts

    def _char_prefixes(self, word: str) -> np.ndarray:
        """Token counts of one word's prefixes by characters instead of bytes."""
        by_byte = self.word_prefixes(word.encode())
        ends = np.cumsum([0, *(len(c.encode()) for c in word)])
        return np.asarray(by_byte)[ends]


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Token count of each text: 0 for null and empty ones."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = for_process(PrefixCounter, vocabulary_path)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def prefix_token_counts(text: Column, vocabulary_path: str) -> Column:
    """The table of counts to store beside a text: element i (from 0) is the token
    count of its first i characters. Null texts have the table of the empty text."""

    @F.pandas_udf("array<int>")
    def table(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = for_process(PrefixCounter, vocabulary_path)
        for texts in batches:
            yield pd.Series([counter.prefixes(t).astype("int32") for t in texts], dtype=object)

    return table(text)


def chars_within_budget(prefix_counts: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, from a stored table."""
    fits = F.transform(prefix_counts, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names that the input already has are replaced; repeated rows
    are each counted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, vocabulary_path)}
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
