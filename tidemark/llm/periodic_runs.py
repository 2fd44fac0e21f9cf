"""Passages that repeat one block of words over and over ("runs").

A run is a stretch of words with a smallest period: words that far apart are equal, and
no neighbouring word continues it. How far two places of a text agree, to the right or
to the left, is answered in constant time by suffix trees of the text and its reversal:
the answer is the depth of two leaves' lowest common ancestor, a range minimum over the
tree's Euler tour. The smallest rotation of a run's period is the longest Lyndon word at
its place, so one candidate per place and word order, extended both ways, finds all runs.

Trees are built only for the parts of a text where groups of four words keep coming back
at the distances that a run needs; no run lies outside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4  # words compared at once when looking for repeating parts


@dataclass(frozen=True)
class Repeats:
    """A run counts if it has ``least_words`` words and ``least_times`` periods."""

    least_words: int = 6
    least_times: int = 4

    def least(self, period: int) -> int:
        return max(self.least_words, self.least_times * period)


def suffix_tree(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the depth at which each parts from the one before it.

    Ukkonen's construction reads the text once and extends all suffixes together; the
    Euler tour then visits the leaves. ``text`` holds numbers from 1 and gets a 0 as end.
    """
    text = [*text, 0]
    size, letters = len(text), max(text) + 1
    start, end, link = [0], [0], [0]
    child: dict[int, int] = {}  # by parent * letters + first letter of the edge
    suffix = [-1]  # number of the suffix that ends in a leaf
    node = edge = length = waiting = added = 0
    for at, letter in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * letters + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(at)
                end.append(size)
                link.append(0)
                suffix.append(added)
                added += 1
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                span = end[below] - first
                if length >= span:
                    node = below
                    edge += span
                    length -= span
                    continue
                if text[first + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                start += (first, at)
                end += (first + length, size)
                link += (0, 0)
                suffix += (-1, added)
                added += 1
                child[key] = middle
                child[middle * letters + letter] = middle + 1
                start[below] = first + length
                child[middle * letters + text[first + length]] = below
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return _tour(child, letters, suffix, start, end)


def _tour(
    child: dict[int, int], letters: int, suffix: list[int], start: list[int], end: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of the tree in the order of their suffixes, and before each leaf the
    lowest depth since the last one."""
    keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
    below = np.fromiter(child.values(), dtype=np.int64, count=len(child))
    # Larger letters first, as the stack turns the order around.
    order = np.argsort(-keys)
    parents = keys[order] // letters
    below = below[order].tolist()
    nodes = np.arange(len(start))
    ends = np.searchsorted(-parents, -nodes, side="right").tolist()
    begins = np.searchsorted(-parents, -nodes, side="left").tolist()
    leaves, lows = [], []
    stack, over, low = [0], [0], 0
    pop, pop_over, size = stack.pop, over.pop, len(start)
    while stack:
        node, above = pop(), pop_over()
        if above < low:
            low = above
        if (own := suffix[node]) >= 0:
            leaves.append(own)
            lows.append(low)
            low = size
        else:
            under = below[begins[node] : ends[node]]
            stack += under
            over += [above + end[node] - start[node]] * len(under)
    return np.array(leaves), np.array(lows)


class CommonPrefixes:
    """How far any two suffixes of a text agree, in constant time per question."""

    def __init__(self, text: list[int]):
        leaves, lows = suffix_tree(text)
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [lows.astype(np.int32)]  # minima over 1, 2, 4, ... neighbours
        span = 1
        while 2 * span <= len(lows):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def agree(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common letters from places ``one`` and ``other`` on, which differ."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype("f8"))[1] - 1
        found = np.zeros(len(low), dtype=np.int64)
        for i in np.unique(level):
            own = level == i
            table = self.least[i]
            found[own] = np.minimum(table[low[own]], table[high[own] - (1 << int(i)) + 1])
        return found


def _next_beyond(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller value (the last place has the smallest)."""
    found, waiting = [0] * len(rank), []
    for at, own in enumerate(rank):
        while waiting and rank[waiting[-1]] > own:
            found[waiting.pop()] = at
        waiting.append(at)
    for at in waiting:
        found[at] = len(rank) - 1
    return found


def runs_of(text: list[int], repeats: Repeats) -> np.ndarray:
    """All runs of a text of numbers from 1: rows of start, length and period."""
    size = len(text)
    right, left = CommonPrefixes(text), CommonPrefixes(text[::-1])
    place = np.arange(size)
    rank = right.rank.tolist()
    found = []
    for order in (rank, [-r for r in rank[:-1]] + [-size - 1]):
        period = np.array(_next_beyond(order)[:-1]) - place
        likely = (repeats.least(1) <= size) & (repeats.least_times * period <= size)
        likely &= place + period < size
        at, own = place[likely], period[likely]
        after = right.agree(at, at + own)
        before = np.zeros(len(at), dtype=np.int64)
        inner = at > 0
        mirrored = size - at[inner]
        before[inner] = left.agree(mirrored, mirrored - own[inner])
        found.append(np.stack((at - before, before + own + after, own), axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    enough = np.maximum(repeats.least_words, repeats.least_times * runs[:, 2])
    return runs[runs[:, 1] >= enough]


def repeating_parts(hashes: np.ndarray, repeats: Repeats) -> list[tuple[int, int]]:
    """Parts of a text (first word, end) that hold every run, with a word to spare at
    both ends. In a run of period q, all groups of words behind the first q stood at most
    q words before; equal hashes of different groups only make parts larger."""
    size = len(hashes)
    if size < repeats.least_words:
        return []
    if repeats.least(1) - GRAM < 1 or repeats.least_times < 3:
        return [(0, size)]
    mixed = hashes[: size - GRAM + 1].copy()
    for i in range(1, GRAM):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[i : size - GRAM + 1 + i]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    short = (mixed >> np.uint64(48)).astype(np.uint16)
    order = np.argsort(short, kind="stable")
    again = short[order[1:]] == short[order[:-1]]
    back = np.full(len(short), size)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    close = back <= size // repeats.least_times + 1
    if min(repeats.least(1) - 1, repeats.least(2) - 2) > GRAM:  # two groups or more in every run
        close = close[1:] & close[:-1]
    if not close.any():
        return []
    parts, reach = [], 1
    while repeats.least(reach // 2 + 1) <= size:
        near = np.concatenate(([False], back <= reach, [False]))
        turns = np.flatnonzero(near[1:] != near[:-1])
        begin, stop = turns[::2], turns[1::2]
        period = reach // 2 + 1  # the smallest that this reach adds
        for a, b in zip(begin.tolist(), stop.tolist(), strict=True):
            if b - a >= repeats.least(period) - period - GRAM + 1:
                parts.append((max(a - reach - 1, 0), min(b + GRAM, size)))
        reach *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(parts):
        if merged and a < merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def find_runs(words: list[bytes], repeats: Repeats = Repeats()) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, by start and period."""
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    found = []
    for begin, end in repeating_parts(hashes, repeats):
        numbers: dict[bytes, int] = {}
        text = [numbers.setdefault(w, len(numbers) + 1) for w in words[begin:end]]
        found += [(begin + s, n, p) for s, n, p in runs_of(text, repeats).tolist()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without the repetitions of each run: only its first period stays."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = list(compress(words, kept))
    return b" ".join(words)


def periodic_runs(text: Column, repeats: Repeats = Repeats()) -> Column:
    """Struct of ``runs`` (array of ``start``, ``length`` and ``period`` in words) and
    ``collapsed``, the text's words joined by one space without the repetitions.

    Words are what ASCII white space separates. Null, empty and blank texts have no runs
    and an empty ``collapsed``. Texts are searched whole.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for texts in batches:
            found, collapsed = [], []
            for text in texts:
                words = (text or "").encode().split()
                runs = find_runs(words, repeats)
                found.append([dict(zip(names, run, strict=True)) for run in runs])
                collapsed.append(collapse(words, runs).decode())
            yield pd.DataFrame({"runs": found, "collapsed": collapsed})

    return find(text)


def _more_times(best: Column, run: Column) -> Column:
    """The run with more periods to its length, by exact comparison; the earlier of equals."""
    more = run["length"] * best["period"] > best["length"] * run["period"]
    return F.when(best.isNull() | more, run).otherwise(best)


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli``
    (periods in a thousandth) of the run that repeats most often, null without runs; and
    SHA-256 digests of all runs and of the collapsed text. Repeated rows are each searched."""
    found = docs.select(id_col, periodic_runs(F.col(text_col)).alias("found"))
    runs = F.col("found.runs")
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.reduce(runs, none, _more_times)
    summed = found.select(
        id_col,
        F.size(runs).cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
    return summed.select(
        id_col, "n_runs", "best.*",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
