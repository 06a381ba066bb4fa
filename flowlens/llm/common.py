"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from flowlens.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later stages then start from files that survive the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0xD1342543DE82EF95
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2 ** 64; kept and grown as needed."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class SpanHasher:
    """64-bit hashes of any spans of a byte string, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of `width` bytes, by start."""
        n = len(self._sums) - width
        return mix64((self._sums[width:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """Hashes of all runs of `words` words, with repeats; a shorter text is one run, an empty one none."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    own = SpanHasher(data)(edges[::2], edges[1::2])
    count, width = max(len(own) - words + 1, 1), min(words, len(own))
    total = np.zeros(count, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + own[j : j + count]
    return mix64(total)


def spans_of(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which the 256-entry table `inside` holds."""
    own = np.concatenate([[False], inside[data], [False]])
    edges = np.flatnonzero(own[1:] != own[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
    """Hashes of ordered spans; the hasher sees about `at_once` bytes at a time, so that its tables stay small."""
    out, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + at_once, "right")), first + 1)
        hashed = SpanHasher(data[base : ends[last - 1]])
        out[first:last] = hashed(starts[first:last] - base, ends[first:last] - base)
        first = last
    return out


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))
