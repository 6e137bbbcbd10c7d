"""Removing byte strings that occur more than once in a corpus, by a hash-compared suffix sort.

:mod:`skyledger.llm.repeats` brings together the fragments that may hold equal strings.  Inside
a shard the suffixes at every window start are sorted by mergesort.  Two suffixes are compared
through prefix polynomial hashes: a binary search over the length finds their common extension in
a logarithmic number of steps, and the byte after it decides.  Neighbours in the sorted order
that agree over a whole window are equal; their bytes are then compared to rule out collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm import textscan as ts
from skyledger.llm.repeats import ID, OTHERS, ROW, TEXT, Shard, Windows, covered_units, keyed_documents, repeated_windows

#: Windows sorted at a time in a task; a larger group of one anchor is sorted offset by offset.
SORTED_AT_ONCE = 400_000


class Suffixes:
    """Suffixes of ``data``, compared over at most ``size`` bytes."""

    def __init__(self, data: np.ndarray, size: int):
        self.data, self.size = data, size
        self.prefix = ts.prefix_hashes(data)

    def same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return ts.span_hashes(self.prefix, left, left + length) == ts.span_hashes(self.prefix, right, right + length)

    def order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair: how the left suffix compares with the right one."""
        out = np.zeros(len(left), np.int8)
        open_ = np.flatnonzero(self.data[left] != self.data[right])
        out[open_] = np.where(self.data[left[open_]] < self.data[right[open_]], -1, 1)
        open_ = np.flatnonzero(out == 0)
        open_ = open_[~self.same(left[open_], right[open_], self.size)]
        p, q = left[open_], right[open_]
        low, high = np.ones(len(p), np.int64), np.full(len(p), self.size - 1)
        while np.any(low < high):
            middle = (low + high + 1) // 2
            equal = self.same(p, q, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        out[open_] = np.where(self.data[p + low] < self.data[q + low], -1, 1)
        return out

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Sort the suffixes ``at`` within each group (groups stand together), by mergesort."""
        at = at.copy()
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(at)])
        width = 1
        while width < sizes.max(initial=0):
            wide = sizes > width
            index = ts.ragged(starts[wide], sizes[wide])
            begin, size = np.repeat(starts[wide], sizes[wide]), np.repeat(sizes[wide], sizes[wide])
            local = index - begin
            pair = local // (2 * width) * (2 * width)
            is_left = local - pair < width
            other = begin + np.where(is_left, np.minimum(pair + width, size), pair)
            other_end = begin + np.where(is_left, np.minimum(pair + 2 * width, size), pair + width)
            low, high = other.copy(), other_end
            busy = np.flatnonzero(low < high)
            while len(busy):
                middle = (low[busy] + high[busy]) // 2
                found = self.order(at[middle], at[index[busy]])
                before = np.where(is_left[busy], found < 0, found <= 0)
                low[busy] = np.where(before, middle + 1, low[busy])
                high[busy] = np.where(before, high[busy], middle)
                busy = busy[low[busy] < high[busy]]
            rank = begin + pair + (local - pair - np.where(is_left, 0, width)) + (low - other)
            merged = at.copy()
            merged[rank] = at[index]
            at = merged
            width *= 2
        return at

    def verified(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the bytes of pairs whose hashes agree.

        Where the pair one byte earlier is in the list as well, only the last byte is new.
        """
        partner = np.full(len(self.data) + 1, -1)
        partner[left + 1] = right + 1
        known = partner[left] == right
        out = np.ones(len(left), bool)
        tail = np.flatnonzero(known)
        out[tail] = self.data[left[tail] + self.size - 1] == self.data[right[tail] + self.size - 1]
        reach = np.arange(self.size)
        for whole in np.array_split(np.flatnonzero(~known), max(1, int((~known).sum()) * self.size >> 22)):
            out[whole] = (self.data[left[whole, None] + reach] == self.data[right[whole, None] + reach]).all(1)
        return out


def suffix_classes(shard: Shard, what: Windows) -> np.ndarray:
    """Number the classes of equal windows of a shard by sorting their suffixes."""
    suffixes = Suffixes(shard.data, what.size)
    total = int(shard.count.sum())
    at = ts.ragged(shard.offsets[:-1], shard.count)
    begins = np.cumsum(shard.count) - shard.count
    offset = np.repeat(shard.lead, shard.count) - (np.arange(total) - np.repeat(begins, shard.count))
    group = np.repeat(shard.anchor.astype(np.int64), shard.count) * (what.size + 1) + offset
    order = np.argsort(group, kind="stable")
    group = group[order]
    number = np.empty(len(shard.data), np.int64)
    bounds = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SORTED_AT_ONCE, "right")) - 1)
        part = slice(bounds[first], bounds[last])
        ranked = suffixes.sort(at[order[part]], group[part])
        equal = (group[part][1:] == group[part][:-1]) & suffixes.same(ranked[:-1], ranked[1:], what.size)
        pairs = np.flatnonzero(equal)
        equal[pairs] = suffixes.verified(ranked[pairs], ranked[pairs + 1])
        number[ranked] = bounds[first] + np.cumsum(np.r_[0, ~equal])
        first = last
    return number[at]


def _strip(what: Windows, kept_columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ts.runs(batch.column(TEXT)):
                gone = covered_units(batch.column("spans"), first, last, offsets, what)
                kept, edge = ~gone, np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begun = gone & (edge[:-1] | np.r_[True, kept[:-1]])
                texts = [data[a:b][kept[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                removed, spans = (np.r_[0, np.cumsum(x)] for x in (gone, begun))
                yield pa.record_batch(
                    [
                        *(batch.column(c).slice(first, last - first) for c in kept_columns),
                        pa.array(np.diff(offsets)),
                        pa.array(removed[offsets[1:]] - removed[offsets[:-1]]),
                        pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                        pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                        pa.array([x.decode("utf-8", "ignore") for x in texts], pa.string()),
                    ],
                    names=[*kept_columns, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
                )

    return strip


def drop_repeated_bytes(docs: DataFrame, size: int = 400, gram: int = 96, with_others: bool = False) -> DataFrame:
    """Cut out every byte that lies in a string of ``size`` bytes found more than once.

    Strings are judged on the texts as given, overlaps count, and no match crosses documents.
    Returns a row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    removed runs), ``kept_sha256`` of the remaining bytes and ``kept_text`` (a character cut in
    half is left out).  Null texts are empty.  Repeated rows are two documents, so they lose all
    text that is long enough.  Other columns are left out, or with ``with_others`` come as the struct
    ``others``.  ``docs`` must be a stored table.
    """
    what = Windows(size, gram, words=False)
    keyed = keyed_documents(docs, with_others)
    found = repeated_windows(keyed, what, suffix_classes, later_only=False, shard_windows=300_000)
    kept_columns = [ID, OTHERS] if with_others else [ID]
    spans = F.coalesce("spans", F.expr("array()").cast(found.schema["spans"].dataType)).alias("spans")
    joined = keyed.join(found, ROW, "left").select(*kept_columns, TEXT, spans)
    fields = StructType([joined.schema[c] for c in kept_columns]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string").add("kept_text", "string")
    return joined.mapInArrow(_strip(what, kept_columns), fields)
