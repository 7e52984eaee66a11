"""Words and characters of many whole texts at once, for use inside Spark tasks.

A task gets texts as Arrow columns.  These functions treat a column as one long array with
the places where each text starts, so that work per byte runs in numpy and not in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers; equal inputs give equal outputs and no two inputs collide."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit integers."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE) + mixed(np.array([seed]))[0])


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; the last entry is the end."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, places, data = column.buffers()
    starts = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or starts[-1] == starts[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def code_points(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``utf8`` returns, with one entry per character."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, heads[starts]


def lowered(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


@cache
def _byte_values() -> np.ndarray:
    return numbers(1 << 8, seed=1)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse, modulo 2**64."""
    if len(_powers[0]) < count:
        size = max(count, PIECE_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:count], _powers[1][:count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, the same wherever the span lies."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:], dtype=np.uint64)
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: where each lies in the data, its hash, and the number of the
    first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> Words:
    """Split texts at the bytes for which the table ``separators`` is true."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(_byte_values()[data], begin, end)
    return Words(begin, end, hashes, np.searchsorted(begin, starts))


def table_of(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 truth values that is true for bytes within the given ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = table_of((0x20, 0x20), (0x09, 0x0D))


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and where those of each text start.

    A text with fewer words has one run of them all; a text without words has none.
    """
    count = np.diff(found.first)
    runs = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    begin = found.first[:-1][text] + np.arange(first[-1]) - first[:-1][text]
    size = np.minimum(count[text], length)
    total = np.zeros(len(begin), np.uint64)
    for place, factor in enumerate(numbers(length, seed=2) | np.uint64(1)):
        here = place < size
        total[here] += mixed(found.hashes[begin[here] + place] * factor)
    return mixed(total + size.astype(np.uint64)), first
