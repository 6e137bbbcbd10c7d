"""Vectorised scans over Arrow string columns: words, rolling hashes and minimisers.

Tasks that read whole texts use these helpers inside ``mapInArrow``.  Everything works on
the UTF-8 bytes of a run of texts at once, so no Python code runs per word.  Hashes depend on
content alone and agree between workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20
#: Bytes that Spark hands to a task at once; a longer text comes alone.
BATCH_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Everything that is not a digit, a letter or part of a non-ASCII character.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[0x30:0x3A] = NOT_ALNUM[0x41:0x5B] = NOT_ALNUM[0x61:0x7B] = NOT_ALNUM[0x80:] = False

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def bound_batches(spark: SparkSession) -> None:
    """Have tasks get texts a few MB at a time, however long the texts of a table are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand and shared by a worker."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n + 1:
            size = max(n + 1, RUN_BYTES + 2)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts and the last ends.  Null: empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]), offsets - offsets[0]


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts: (first row, past the last row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix polynomial hashes modulo 2**64; entry i covers the first i bytes."""
    up, _ = Powers.upto(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal spans have equal hashes wherever they stand."""
    _, down = Powers.upto(len(prefix))
    return (prefix[end] - prefix[start]) * down[start]


class Words:
    """The words of a run of texts.

    ``start`` and ``end`` are byte positions, ``row`` the text that holds the word, ``first``
    the number of words before each text (one entry more than texts), ``hash`` 64 bits of
    the word's content.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE):
        inside = ~breaks[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hash = mix(span_hashes(prefix_hashes(data), self.start, self.end) + (self.end - self.start).astype(np.uint64))

    def __len__(self) -> int:
        return len(self.start)


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of n consecutive 64-bit values; the result is n - 1 shorter."""
    size = max(0, len(values) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * _BASE + values[i : i + size]
    return mix(out)


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in each window of ``width`` values."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    low, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        size = len(low) - step
        right = low[step:] < low[:size]
        at = np.where(right, at[step:], at[:size])
        low = np.where(right, low[step:], low[:size])
        span += step
    return at[:count]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of each span, one span after another."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths)


def binary_column(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of the byte spans [start, end) of ``data``."""
    lengths = ends - starts
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[ragged(starts, lengths)]))])
