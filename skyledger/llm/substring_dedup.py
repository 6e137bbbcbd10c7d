"""Removing word sequences that an earlier document already holds, by FM-index search.

:mod:`skyledger.llm.repeats` brings together the fragments that may hold equal sequences.  Each
shard of fragments becomes a compressed FM-index: the Burrows-Wheeler transform of its words,
kept as bit vectors of a wavelet matrix.  The windows of the fragments are then streamed
through it: backward search extends every match to the left, one word a step, until it is the
only one left or as long as the threshold.  Windows that end in the same interval are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import textscan as ts
from skyledger.llm.repeats import ID, ROW, TEXT, Shard, Windows, covered_units, keyed_documents, repeated_windows


class BitVector:
    """Packed bits with counts per 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """FM-index of strings over symbols 1, 2, ...; each string ends with its own terminator."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        """``symbols`` holds 0 at the positions ``ends``, where the strings end."""
        n = len(symbols)
        rank = symbols + len(ends)
        rank[ends] = np.arange(len(ends))
        span = 1
        while True:
            following = np.zeros(n, np.int64)
            following[: max(0, n - span)] = rank[span:] + 1
            key = rank * (int(rank.max()) + 2) + following
            order = np.argsort(key)
            ranked = key[order]
            new = np.r_[False, ranked[1:] != ranked[:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new)
            if new.sum() == n - 1:
                break
            span *= 2
        transform = symbols[order - 1]
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (transform >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(n - ones.sum())))
            transform = np.r_[transform[~ones], transform[ones]]
        #: Where each symbol's run begins below the last level.
        self.base = np.searchsorted(_reversed_bits(transform, len(self.levels)), _reversed_bits(np.arange(len(self.starts) - 1), len(self.levels)))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches that have ``symbol`` before those in [low, high)."""
        base = self.base[symbol]
        first = self.starts[symbol] - base
        for bit, ones, zeros in self.levels:
            set_ = (symbol >> bit & 1).astype(bool)
            low_ones, high_ones = ones.ones(low), ones.ones(high)
            low = np.where(set_, zeros + low_ones, low - low_ones)
            high = np.where(set_, zeros + high_ones, high - high_ones)
        return first + low, first + high


def _reversed_bits(values: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros_like(values)
    for bit in range(width):
        out = out << 1 | (values >> bit & 1)
    return out


def fm_classes(shard: Shard, what: Windows) -> np.ndarray:
    """Number the classes of equal windows of a shard by searching them in its FM-index."""
    words = ts.Words(shard.data, shard.offsets)
    _, code = np.unique(words.hash, return_inverse=True)
    fragments = len(shard.count)
    place = np.arange(len(words)) + words.row
    symbols = np.zeros(len(words) + fragments, np.int64)
    symbols[place] = code + 1
    index = FMIndex(symbols, words.first[1:] + np.arange(fragments))
    last = ts.ragged(words.first[:-1] + np.arange(fragments), shard.count) + what.size - 1
    symbol = symbols[last]
    low, high = index.starts[symbol], index.starts[symbol + 1]
    number = -1 - np.arange(len(last))
    busy = np.flatnonzero(high - low > 1)
    low, high = low[busy], high[busy]
    for step in range(1, what.size):
        low, high = index.extend(symbols[last[busy] - step], low, high)
        several = high - low > 1
        busy, low, high = busy[several], low[several], high[several]
    number[busy] = low
    return number


def _strip(what: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ts.runs(batch.column(TEXT)):
                words = ts.Words(data, offsets)
                gone = covered_units(batch.column("spans"), first, last, words.first, what)
                kept = np.flatnonzero(~gone)
                # Each kept word is copied with one byte after it, which becomes the space.
                padded = np.append(data, np.uint8(32))
                lengths = words.end[kept] - words.start[kept] + 1
                joined = padded[ts.ragged(words.start[kept], lengths)]
                ends = np.cumsum(lengths)
                joined[ends - 1] = 32
                bounds = np.r_[0, ends][np.searchsorted(kept, words.first)]
                texts = [joined[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                removed = np.r_[0, np.cumsum(gone)]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(words.first)),
                        pa.array(removed[words.first[1:]] - removed[words.first[:-1]]),
                        pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                        pa.array([x.decode() for x in texts], pa.string()),
                    ],
                    names=[ID, "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return strip


def drop_seen_word_runs(docs: DataFrame, size: int = 13, gram: int = 5) -> DataFrame:
    """Cut out every word inside a run of ``size`` words that a document with a smaller id holds.

    Words stand between ASCII white space and are compared as they are.  Returns a row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` (the other
    words, joined by single spaces).  Null texts have no words.  A null id counts as the largest;
    rows with equal ids leave each other alone.  Other columns are ignored.  ``docs`` must be a
    stored table.
    """
    what = Windows(size, gram, words=True)
    keyed = keyed_documents(docs)
    found = repeated_windows(keyed, what, fm_classes, later_only=True, shard_windows=100_000)
    joined = keyed.join(found, ROW, "left").select(ID, TEXT, F.coalesce("spans", F.expr("array()").cast(found.schema["spans"].dataType)).alias("spans"))
    return joined.mapInArrow(_strip(what), f"{ID} long, n_words long, n_removed long, kept_sha256 string, kept_text string")
