"""Hashes of many substrings of one text at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15


def text_names(text: Column) -> list[Column]:
    """Columns ``text_a`` and ``text_b``: two digests that together name a text."""
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("b"), text).alias("text_b")]


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's long."""
    return value - (1 << 64) if value >> 63 else value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class SubstringHasher:
    """Polynomial hashes modulo 2**64 from prefix sums: equal substrings have equal hashes."""

    def __init__(self):
        self.letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums of a text's bytes, for :meth:`between`."""
        if len(self.powers) <= len(data):
            steps = np.ones((2, 2 * len(data) + 2), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends`` (arrays or slices of equal length)."""
        return mixed((sums[ends] - sums[starts]) * self.inverses[: len(sums)][starts])
