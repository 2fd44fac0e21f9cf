"""Pack tokenized documents into training sequences of a fixed length.

Documents become token ids followed by one end id; only those longer than a
sequence are cut, into full pieces and a rest. Pieces are packed by best-two-fit:
a sequence is filled greedily with the longest piece that still fits, then its
shortest piece is swapped for two unpacked pieces that fill the gap more tightly.

Two pieces of equal length are interchangeable, so the packing is planned on the
count of pieces per length: at most one count per possible length, however large
the corpus. The plan is a list of sequence patterns with repetitions. Spark numbers
the pieces of each length, and a piece's number gives its sequence and offset.

Null texts pack as empty ones (just the end id). Repeated rows are packed one by one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import number_rows, store
from tidemark.llm.memory import Memory, for_process

# Separators that str.split() treats as blanks but the tokenizers do not.
NOT_BLANK = "\x1c\x1d\x1e\x1f"
PIECES_PER_TASK = 100_000


class WordIds(Memory):
    """Token ids of words, as little-endian 32-bit bytes, remembered by word.

    For vocabularies that drop white space, so that a text's ids are those of its
    words in order.
    """

    def __init__(self, vocabulary_path: str, remembered: int = 800_000):
        super().__init__(self._word, remembered)
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        # Whether capitals change nothing. Special strings hold no capitals.
        self.lower_cases = self.encode("Aa aA") == self.encode("aa aa")

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        # A letter and the sign after it are never one token.
        if word[-1] in ".," and len(word) > 1 and word[-2].lower().isalpha():
            return self[word[:-1]] + self[word[-1]]
        if self.lower_cases and word.isascii() and (lower := word.lower()) != word:
            return self[lower]
        return self.encode(word)

    def text_ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(sign in text for sign in NOT_BLANK):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_lengths(text: Column, vocabulary_path: str) -> Column:
    """Number of token ids of each text without its end id; 0 for null texts."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = for_process(WordIds, vocabulary_path)
        for texts in batches:
            yield pd.Series([len(words.text_ids(t)) // 4 for t in texts], dtype="int64")

    return count(text)


def cut_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Token ids of each text plus ``end_id``, cut into pieces of at most ``capacity``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers) and, if asked for, the ``ids`` themselves.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = for_process(WordIds, vocabulary_path)
        for batch in batches:
            rows = []
            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                ids = words.text_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (key, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype("i4")) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return docs.select(id_col, text_col).mapInPandas(cut, schema)


@dataclass(frozen=True)
class Run:
    """``repeats`` sequences in a row that each hold ``copies`` pieces of ``length``
    from ``offset`` on, taking that length's pieces from number ``first`` on."""

    length: int
    first: int
    repeats: int
    copies: int
    sequence: int
    offset: int


def _fill(free: int, left: list[int], capacity: int) -> Counter:
    """The lengths of one sequence. ``free`` has a bit for every length in ``left``."""
    used: Counter = Counter()

    def take(length: int) -> int:
        used[length] += 1
        return free & ~(1 << length) if used[length] == left[length] else free

    gap = capacity
    while (fitting := free & ((2 << gap) - 1)) > 1:
        length = fitting.bit_length() - 1
        free = take(length)
        gap -= length
    smallest = min(used)
    room = gap + smallest
    # mirrored has bit (capacity - length) for every free length.
    mirrored = int(format(free | 1 << (capacity + 1), "b")[::-1], 2) >> 1
    for total in range(room, smallest, -1):
        if gap == 0:
            break
        pairs = free & (mirrored >> (capacity - total)) & ((1 << total) - 1) & ~1
        while pairs:
            a = pairs.bit_length() - 1
            pairs &= ~(1 << a)
            if a * 2 != total or left[a] - used[a] >= 2:
                used[smallest] -= 1
                used.update((a, total - a))
                return +used
    return used


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-two-fit over piece counts by length. Every pattern of lengths repeats
    until one of its lengths runs short, which bounds the number of patterns."""
    left = [0] * (capacity + 1)
    for length, count in counts.items():
        left[length] = count
    total = list(left)
    free = sum(1 << length for length, count in enumerate(left) if count)
    runs, sequence = [], 0
    while free:
        pattern = _fill(free, left, capacity)
        repeats = min(left[length] // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first = total[length] - left[length]
            runs.append(Run(length, first, repeats, copies, sequence, offset))
            offset += length * copies
            left[length] -= repeats * copies
            if not left[length]:
                free &= ~(1 << length)
        sequence += repeats
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to
    ``capacity``. Offsets are gapless from 0 in every sequence.

    The pieces are evaluated more than once, so give a stored table.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_packing(counts, capacity), key=lambda r: (r.length, r.first))
    table = np.array(
        [(r.length, r.first, r.copies, r.sequence, r.offset) for r in runs], dtype="i8"
    ).reshape(-1, 5)
    # Length and number in one sorted key: numbers stay far below 2^48.
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers = length.to_numpy("i8"), number.to_numpy("i8")
        found = np.searchsorted(keys, (lengths << 48) + numbers, side="right") - 1
        _, first, copies, sequence, offset = table[found].T
        ahead = numbers - first
        return pd.DataFrame(
            {"sequence_id": sequence + ahead // copies, "offset": offset + ahead % copies * lengths}
        )

    order = [c for c in pieces.columns if c not in ("length", "ids")]
    # Most pieces of long documents have the same length, so a length may need many tasks.
    parts = max(16, max(counts.values(), default=0) // PIECES_PER_TASK)
    numbered = number_rows(pieces, ["length"], order, "_number", buckets=parts)
    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents with their sequence and offset (see ``cut_pieces``)."""
    pieces = cut_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col, with_ids)
    return pack_pieces(store(pieces, "packing-pieces"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with their ids. A group
    holds at most one sequence, so it stays within ``capacity`` ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids")
    )
