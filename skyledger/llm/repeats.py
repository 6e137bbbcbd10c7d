"""Finding windows of text that occur more than once in a corpus, without comparing all pairs.

A window is a run of ``window`` consecutive units (bytes or words) of one document.  Each
window is assigned to the smallest-hash ``gram`` inside it, its anchor.  Equal windows have equal
anchors, so only anchors that occur twice or more matter, and everything that can be equal
meets in one shard:

1. every document lists its anchors;
2. one shuffle by anchor keeps the anchors seen more than once;
3. the documents cut out the fragments of text whose windows have such an anchor;
4. fragments are sorted by anchor, and each task feeds whole anchors, a bounded shard at a
   time, to an index that tells which windows are equal;
5. the decisions go back to their documents as runs of windows.

The index is a parameter: :mod:`skyledger.llm.suffix_dedup` sorts suffixes and
:mod:`skyledger.llm.substring_dedup` searches an FM-index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import textscan as ts

#: Row key, document id and text: what the steps below read and join by.
ROW, ID, TEXT = "row_key", "doc_id", "text"
#: All other columns of a document, for operators that return whole documents.
OTHERS = "others"
NO_ID = np.iinfo(np.int64).max
#: Windows of all fragments, copies included, that a task decides on together.
WINDOWS_AT_ONCE = 1_000_000
#: Distinct windows that an index gets at once, also where a single anchor has more.
WINDOWS_INDEXED = 1_000_000


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` units, anchored by grams of ``gram`` units; words or bytes."""

    size: int
    gram: int
    words: bool


@dataclass
class Shard:
    """Distinct fragments of whole anchors, as handed to an index.

    ``data`` holds the fragments back to back from ``offsets``; ``anchor`` numbers their anchors;
    ``lead`` is the number of units from the first window's start to the anchor; ``count`` the
    windows of the fragment.
    """

    data: np.ndarray
    offsets: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    count: np.ndarray


#: Gives each window of a shard, fragment by fragment, the number of its class of equal windows.
Index = Callable[[Shard, Windows], np.ndarray]


def keyed_documents(docs: DataFrame, with_others: bool = False) -> DataFrame:
    """Documents with a key per row, dealt by it.  The steps that join by it share one shuffle.

    The key counts rows as they are scanned, so ``docs`` must be a stored table or a
    deterministic projection of one.
    """
    ts.bound_batches(docs.sparkSession)
    others = [F.struct(*(c for c in docs.columns if c not in (ID, TEXT))).alias(OTHERS)] if with_others else []
    return docs.select(F.monotonically_increasing_id().alias(ROW), F.col(ID).cast("long").alias(ID), F.col(TEXT), *others).repartition(ROW)


def unit_hashes(data: np.ndarray, offsets: np.ndarray, what: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each unit's gram, the row of each unit, and the first unit of each row."""
    if what.words:
        words = ts.Words(data, offsets)
        return ts.gram_hashes(words.hash, what.gram), words.row, words.first
    prefix = ts.prefix_hashes(data)
    at = np.arange(max(0, len(data) - what.gram + 1))
    grams = ts.mix(ts.span_hashes(prefix, at, at + what.gram))
    return grams, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), offsets


@dataclass
class Runs:
    """Runs of windows that share an anchor, for some texts.

    ``row`` is the text, ``first`` the run's first window in it, ``count`` its windows and ``lead``
    the units from the first window's start to the anchor.
    """

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray

    def only(self, chosen: np.ndarray) -> "Runs":
        return Runs(*(x[chosen] for x in (self.anchor, self.row, self.first, self.count, self.lead)))


def anchored_runs(data: np.ndarray, offsets: np.ndarray, what: Windows) -> Runs:
    """All windows of some texts as runs that share an anchor."""
    grams, row, begins = unit_hashes(data, offsets, what)
    at = ts.leftmost_minima(grams, what.size - what.gram + 1)
    begin = np.arange(len(at))
    whole = row[begin] == row[begin + what.size - 1] if len(at) else np.zeros(0, bool)
    begin, at = begin[whole], at[whole]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (begin[1:] != begin[:-1] + 1)][: len(at)])
    own = row[begin[new]]
    return Runs(grams[at[new]].view(np.int64), own, begin[new] - begins[own], np.diff(np.r_[new, len(at)]), at[new] - begin[new])


def _anchor_rows(what: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(ROW).to_numpy()
            for first, _, data, offsets in ts.runs(batch.column(TEXT)):
                runs = anchored_runs(data, offsets, what)
                yield pa.record_batch([pa.array(runs.anchor), pa.array(keys[first + runs.row])], names=["anchor", ROW])

    return scan


def _fragment_rows(what: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut out the fragments around the anchors that are listed with each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            ids = batch.column(1).fill_null(NO_ID).to_numpy()
            listed = batch.column(3)
            bounds, anchors = listed.offsets.to_numpy(), listed.values.to_numpy()
            for first, last, data, offsets in ts.runs(batch.column(2)):
                # An anchor listed for one of these texts is listed for all that hold it.
                runs = anchored_runs(data, offsets, what)
                runs = runs.only(np.isin(runs.anchor, anchors[bounds[first] : bounds[last]]))
                if what.words:
                    words = ts.Words(data, offsets)
                    unit = words.first[runs.row] + runs.first
                    start, end = words.start[unit], words.end[unit + runs.count + what.size - 2]
                else:
                    start = offsets[runs.row] + runs.first
                    end = start + runs.count + what.size - 1
                content = ts.span_hashes(ts.prefix_hashes(data), start, end).view(np.int64)
                numbers = [pa.array(x.astype(np.int32)) for x in (runs.first, runs.count, runs.lead)]
                yield pa.record_batch(
                    [pa.array(runs.anchor), pa.array(content), pa.array(keys[first + runs.row]), pa.array(ids[first + runs.row]), *numbers, ts.binary_column(data, start, end)],
                    names=["anchor", "content", ROW, ID, "first", "count", "lead", "fragment"],
                )

    return cut


def _equal_to_previous(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte string after the first: is it the same as the one before it?"""
    lengths = np.diff(offsets)
    same = lengths[1:] == lengths[:-1]
    at = np.flatnonzero(same)
    left, right = ts.ragged(offsets[at], lengths[at]), ts.ragged(offsets[at + 1], lengths[at])
    owner = np.repeat(at, lengths[at])
    same[owner[data[left] != data[right]]] = False
    return same


def _without_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Empty the fragments that are the same as the one before them, so a group of copies is held once."""
    data, offsets = ts.text_bytes(batch.column("fragment"))
    same = np.r_[False, _equal_to_previous(data, offsets)]
    for name in ("anchor", "count", "lead"):
        values = batch.column(name).to_numpy()
        same[1:] &= values[1:] == values[:-1]
    return batch.set_column(batch.schema.get_field_index("fragment"), "fragment", ts.binary_column(data, offsets[:-1], np.where(same, offsets[:-1], offsets[1:])))


def _decided(batch: pa.RecordBatch, what: Windows, index: Index, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Index one shard and report the runs of windows to remove."""
    column = {name: batch.column(name).to_numpy() for name in ("anchor", ROW, ID, "first", "count", "lead")}
    data, offsets = ts.text_bytes(batch.column("fragment"))
    new = np.diff(offsets) > 0
    kind, chosen = np.cumsum(new) - 1, np.flatnonzero(new)
    lengths = np.diff(offsets)[chosen]
    shard = Shard(data[ts.ragged(offsets[chosen], lengths)], np.r_[0, np.cumsum(lengths)], np.cumsum(np.r_[True, np.diff(column["anchor"][chosen]) != 0]) - 1, column["lead"][chosen], column["count"][chosen].astype(np.int64))
    classes = index(shard, what)
    _, classes = np.unique(classes, return_inverse=True)
    owner = np.repeat(np.arange(len(chosen)), shard.count)
    weight = np.bincount(classes, np.bincount(kind)[owner])
    lowest = np.full(len(weight), NO_ID)
    np.minimum.at(lowest, classes, np.minimum.reduceat(column[ID], chosen)[owner])
    begins = np.cumsum(shard.count) - shard.count
    count = column["count"].astype(np.int64)
    total, first = np.r_[0, np.cumsum(count)], 0
    while first < len(kind):
        last = max(first + 1, int(np.searchsorted(total, total[first] + WINDOWS_AT_ONCE, "right")) - 1)
        rows = np.arange(first, last)
        window = classes[ts.ragged(begins[kind[rows]], count[rows])]
        holder = np.repeat(rows, count[rows])
        at = np.flatnonzero(lowest[window] < column[ID][holder] if later_only else weight[window] > 1)
        starts = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (holder[at[1:]] != holder[at[:-1]])][: len(at)])
        own = holder[at[starts]]
        inner = at[starts] + total[first] - total[own]
        yield pa.record_batch([pa.array(column[ROW][own]), pa.array((column["first"][own] + inner).astype(np.int32)), pa.array(np.diff(np.r_[starts, len(at)]).astype(np.int32))], names=[ROW, "first", "count"])
        first = last


def in_bands(batch: pa.RecordBatch, what: Windows, limit: int = WINDOWS_INDEXED) -> Iterator[pa.RecordBatch]:
    """Cut the fragments of a shard with over ``limit`` distinct windows by the distance of these to their anchor.

    Equal windows are equally far from their anchors, so each band can be decided on by itself.
    """
    count, lead = (batch.column(name).to_numpy().astype(np.int64) for name in ("count", "lead"))
    data, offsets = ts.text_bytes(batch.column("fragment"))
    filled = np.diff(offsets) > 0
    total = int(count[filled].sum())
    if total <= limit:
        yield batch
        return
    words = ts.Words(data, offsets) if what.words else None
    distances = what.size - what.gram + 1
    width = max(1, distances * limit // total)
    for nearest in range(0, distances, width):
        begin, end = np.maximum(0, lead - nearest - width + 1), np.minimum(count, lead - nearest + 1)
        rows = np.flatnonzero(begin < end)
        if not len(rows):
            continue
        begin, size, own = begin[rows], (end - begin)[rows], np.flatnonzero(filled[rows])
        # Copies of the fragment before them stay empty.
        start, stop = np.zeros((2, len(rows)), np.int64)
        if words:
            unit = words.first[rows[own]] + begin[own]
            start[own], stop[own] = words.start[unit], words.end[unit + size[own] + what.size - 2]
        else:
            start[own] = offsets[rows[own]] + begin[own]
            stop[own] = start[own] + size[own] + what.size - 1
        same = {name: batch.column(name).take(pa.array(rows)) for name in ("anchor", ROW, ID)}
        first = batch.column("first").to_numpy()[rows] + begin
        yield pa.record_batch({**same, "first": pa.array(first), "count": pa.array(size), "lead": pa.array(lead[rows] - begin), "fragment": ts.binary_column(data, start, stop)})


def _shards(what: Windows, index: Index, later_only: bool, shard_windows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decide(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band in in_bands(pa.Table.from_batches(held).combine_chunks().to_batches()[0], what):
            yield from _decided(band, what, index, later_only)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for batch in map(_without_copies, batches):
            while batch.num_rows:
                distinct = np.where(pc.binary_length(batch.column("fragment")).to_numpy() > 0, batch.column("count").to_numpy(), 0)
                total = np.cumsum(distinct, dtype=np.int64)
                anchors = batch.column("anchor").to_numpy()
                if held and held[-1].column("anchor")[-1].as_py() != anchors[0] and windows >= shard_windows:
                    yield from decide(held)
                    held, windows = [], 0
                cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                full = cuts[np.searchsorted(total[cuts - 1], max(1, shard_windows - windows)) :]
                size = int(full[0]) if len(full) else batch.num_rows
                held.append(batch.slice(0, size))
                windows += int(total[size - 1])
                batch = batch.slice(size)
        if held:
            yield from decide(held)

    return search


def repeated_windows(keyed: DataFrame, what: Windows, index: Index, later_only: bool, shard_windows: int) -> DataFrame:
    """Runs of windows to remove: (row_key, spans), a row per document that has any.

    With ``later_only`` a window goes if it also starts in a document with a smaller id (no
    id counts as the largest); else if it starts anywhere else at all.  Window numbers count
    units from the start of the document.  A shard takes whole anchors up to about
    ``shard_windows`` windows.
    """
    anchors = keyed.mapInArrow(_anchor_rows(what), f"anchor long, {ROW} long")
    same = Window.partitionBy("anchor").orderBy(ROW)
    twice = F.lag(ROW).over(same).isNotNull() | F.lead(ROW).over(same).isNotNull()
    listed = anchors.withColumn("twice", twice).where("twice").groupBy(ROW).agg(F.collect_list("anchor").alias("anchors"))
    fragments = keyed.join(listed, ROW).select(ROW, ID, TEXT, "anchors").mapInArrow(_fragment_rows(what), f"anchor long, content long, {ROW} long, {ID} long, first int, count int, lead int, fragment binary")
    found = fragments.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(_shards(what, index, later_only, shard_windows), f"{ROW} long, first int, count int")
    return found.groupBy(ROW).agg(F.collect_list(F.struct("first", "count")).alias("spans"))


def covered_units(spans: pa.Array, first: int, last: int, begins: np.ndarray, what: Windows) -> np.ndarray:
    """Mark the units that the windows of ``spans`` cover, for the texts first to last of a run."""
    depth = np.zeros(int(begins[-1]) + 1, np.int64)
    bounds, values = spans.offsets.to_numpy(), spans.values
    own = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
    begin = begins[own] + values.field("first").to_numpy()[bounds[first] : bounds[last]]
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + values.field("count").to_numpy()[bounds[first] : bounds[last]] + what.size - 1, -1)
    return np.cumsum(depth)[:-1] > 0
