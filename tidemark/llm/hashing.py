"""Vectorised 64-bit hashing of bytes, words and numbers with numpy."""

from __future__ import annotations

import numpy as np

U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = np.asarray(values, dtype=U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def random_numbers(count: int, seed: int) -> np.ndarray:
    """The same ``count`` pseudo-random 64-bit numbers for a seed on every machine."""
    steps = np.arange(1, count + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)
    return mix(steps + mix(np.array([seed], dtype=U64)))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(count, base, dtype=U64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=U64)


WORD_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {"powers": powers(WORD_BASE, 1 << 12)}


def word_hashes(text: str, byte_values: np.ndarray) -> np.ndarray:
    """A hash per word of the text, in order. ``byte_values`` gives each byte's
    number; bytes with number 0 separate words."""
    values = byte_values[np.frombuffer(text.encode(), dtype=np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside.size and inside[0]:
        starts = np.concatenate(([0], starts))
    if not starts.size:
        return np.empty(0, dtype=U64)
    lengths = np.diff(starts, append=values.size)
    if (longest := int(lengths.max())) > _tables["powers"].size:
        _tables["powers"] = powers(WORD_BASE, 2 * longest)
    first = int(starts[0])
    place = np.arange(first, values.size) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[first:] * _tables["powers"][place], starts - first))
