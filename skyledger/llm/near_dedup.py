"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document's set of word shingles gets several MinHash signatures, one per tree.  A tree is the
sorted order of its signatures: documents with the longest common prefixes stand next to each other.
Documents that share a prefix are candidates; where a region of the order is crowded, the prefix is
made longer until few enough share it; what that leaves apart is compared block by block.  Candidates
whose sketches agree are confirmed on their full sets.  Documents with equal sets count as one until the end, so large groups of copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import textscan as ts
from skyledger.operators.components import connected_components, stored

#: Trees of the forest, and MinHash values in each tree's signature.
TREES, DEPTH = 8, 8
HASHES = np.random.default_rng(5).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Regions with more documents than this are told apart by longer prefixes, and then compared in blocks of about this size.
CROWDED = 2048
#: Candidates agree in this share of their sketches at least; the rest is checked on full sets.
SKETCH_SHARE = 0.55
#: Rows of a tree that a task looks at together.
ROWS_TOGETHER = 20_000


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their shingle sets overlap by ``percent`` of their union."""

    words: int = 5
    percent: int = 75


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's set begins.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    words = ts.Words(ts.LOWER[data], offsets)
    grams = ts.gram_hashes(words.hash, size)
    row = words.row[: len(grams)]
    inside = row == words.row[size - 1 :] if len(grams) else np.zeros(0, bool)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = counts[short] > i
        whole[more] = ts.mix(whole[more] + words.hash[words.first[short[more]] + i] + np.uint64(i + 1))
    grams, row = np.concatenate([grams[inside], whole]), np.concatenate([row[inside], short])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])][: len(grams)]
    return grams[new], np.searchsorted(row[new], np.arange(len(offsets)))


def _signatures(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ts.runs(batch.column(1)):
                sets, begin = shingle_sets(data, offsets, size)
                filled = np.flatnonzero(np.diff(begin))
                low = np.zeros((last - first, len(HASHES)), np.uint64)
                code = np.zeros((2, last - first), np.uint64)
                if len(filled):
                    for i, factor in enumerate(HASHES):
                        low[filled, i] = np.minimum.reduceat(sets * factor, begin[filled])
                    code[0, filled] = np.add.reduceat(sets, begin[filled])
                    code[1, filled] = np.add.reduceat(ts.mix(sets), begin[filled])
                top = (low >> np.uint64(32)).astype(">u4")
                yield pa.record_batch(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(begin)), pa.array(code[0].view(np.int64)), pa.array(code[1].view(np.int64)), _fixed(top.view(np.uint8)), _fixed(ts.mix(low).astype(np.uint8))],
                    names=["doc_id", "n_shingles", "code", "code_2", "orders", "sketch"],
                )

    return scan


def _fixed(rows: np.ndarray) -> pa.Array:
    """A binary column of the rows of a byte matrix."""
    count, width = rows.shape
    return pa.BinaryArray.from_buffers(pa.binary(), count, [None, pa.py_buffer((np.arange(count + 1) * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    data, _ = ts.text_bytes(column)
    return data.reshape(-1, width)


def region_ends(tree: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row of the sorted trees, where its region ends.

    A region shares the tree and the first signature value, or as many values as it takes to have
    no more than ``CROWDED`` rows.  One that stays crowded to the last value is cut into blocks.
    """
    n = len(tree)
    ends = np.zeros(n, np.int64)
    crowded = np.ones(n, bool)
    different = np.r_[True, tree[1:] != tree[:-1]]
    for depth in range(order.shape[1]):
        different[1:] |= order[1:, depth] != order[:-1, depth]
        starts = np.flatnonzero(different)
        sizes = np.diff(np.r_[starts, n])
        end, size = np.repeat(starts + sizes, sizes), np.repeat(sizes, sizes)
        ends[crowded] = end[crowded]
        crowded &= size > CROWDED
    return np.where(crowded, np.minimum(ends, np.arange(n) + CROWDED), ends)


def _near_pairs(rows: pa.RecordBatch, similarity: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of one region and different groups whose sketches agree, and how much they do."""
    tree, size, group = (rows.column(c).to_numpy() for c in ("tree", "n_shingles", "group"))
    sketch = _matrix(rows.column("sketch"), len(HASHES))
    ends = region_ends(tree, _matrix(rows.column("order"), 4 * DEPTH).view(">u4"))
    count = ends - np.arange(len(tree)) - 1
    found, total, first = [], np.r_[0, np.cumsum(count)], 0
    while first < len(tree):
        last = max(first + 1, int(np.searchsorted(total, total[first] + 500_000, "right")) - 1)
        i = np.repeat(np.arange(first, last), count[first:last])
        j = ts.ragged(np.arange(first, last) + 1, count[first:last])
        near = (group[i] != group[j]) & (100 * np.minimum(size[i], size[j]) >= similarity.percent * np.maximum(size[i], size[j]))
        i, j = i[near], j[near]
        same = (sketch[i] == sketch[j]).sum(1)
        near = same >= SKETCH_SHARE * len(HASHES)
        found.append((i[near], j[near], same[near]))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found))


def central_partners(rows: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """For each document, the candidate whose sketch agrees most with its whole region."""
    i, j, same = _near_pairs(rows, similarity)
    ids = rows.column("doc_id").to_numpy()
    i, j = np.r_[i, j], np.r_[j, i]
    score = np.bincount(i, np.r_[same, same], len(ids)).astype(np.int64)[j]
    order = np.lexsort((ids[j], -score, i))
    order = order[np.flatnonzero(np.r_[True, np.diff(i[order]) != 0][: len(i)])]
    return pa.record_batch([pa.array(ids[i[order]]), pa.array(ids[j[order]]), pa.array(score[order])], names=["doc_id", "partner", "score"])


def documents_apart(rows: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Documents that have a candidate in another group."""
    i, j, _ = _near_pairs(rows, similarity)
    return pa.record_batch([pa.array(np.unique(rows.column("doc_id").to_numpy()[np.r_[i, j]]))], names=["doc_id"])


def overlaps(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Do two sorted sets share at least ``percent`` of their union?"""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def links_between_groups(rows: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Compare the full sets of candidates, the most similar first, until their groups are one."""
    i, j, same = _near_pairs(rows, similarity)
    ids, group = rows.column("doc_id").to_numpy(), rows.column("group").to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
    joined: dict[int, int] = {}

    def root(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    links = []
    for k in np.argsort(-same, kind="stable"):
        a, b = root(group[i[k]]), root(group[j[k]])
        if a != b and overlaps(sets[i[k]], sets[j[k]], similarity.percent):
            joined[max(a, b)] = min(a, b)
            links.append((int(ids[i[k]]), int(ids[j[k]])))
    return pa.record_batch([pa.array([max(x) for x in links], pa.int64()), pa.array([min(x) for x in links], pa.int64())], names=["high", "low"])


def _pairs_of_blocks(rows: pa.Table, similarity: Similarity) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two blocks and different groups whose sketches agree, a few rows at a time."""
    block, size, group = (rows.column(c).to_numpy() for c in ("block", "n_shingles", "group"))
    sketch = _matrix(rows.column("sketch").combine_chunks(), len(HASHES))
    left, right = np.flatnonzero(block == rows.column("low")[0].as_py()), np.flatnonzero(block == rows.column("high")[0].as_py())
    columns = np.ascontiguousarray(sketch[right].T)
    for first in range(0, len(left), 64):
        some = left[first : first + 64]
        same = np.zeros((len(some), len(right)), np.uint8)
        for own, others in zip(sketch[some].T, columns):
            same += own[:, None] == others
        i, j = np.nonzero(same >= SKETCH_SHARE * len(HASHES))
        i, j = some[i], right[j]
        near = (group[i] != group[j]) & (100 * np.minimum(size[i], size[j]) >= similarity.percent * np.maximum(size[i], size[j]))
        yield i[near], j[near]


def _apart_in_blocks(similarity: Similarity) -> Callable[[pa.Table], pa.Table]:
    def look(rows: pa.Table) -> pa.Table:
        apart = np.zeros(rows.num_rows, bool)
        for i, j in _pairs_of_blocks(rows, similarity):
            apart[i] = apart[j] = True
        return pa.table({"doc_id": rows.column("doc_id").to_numpy()[apart]})

    return look


def _links_in_blocks(similarity: Similarity) -> Callable[[pa.Table], pa.Table]:
    """Compare the full sets of all candidates whose groups are not yet one."""

    def look(rows: pa.Table) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        groups, group = np.unique(rows.column("group").to_numpy(), return_inverse=True)
        data, offsets = ts.text_bytes(rows.column("shingles").combine_chunks())
        sets, begin = np.frombuffer(data.tobytes(), np.uint64), (offsets - offsets[0]) // 8
        size, joined, links = np.diff(begin), np.arange(len(groups)), []
        for i, j in _pairs_of_blocks(rows, similarity):
            bounds = np.r_[np.flatnonzero(np.r_[True, i[1:] != i[:-1]][: len(i)]), len(i)]
            for first, last in zip(bounds[:-1], bounds[1:]):
                one, others = i[first], j[first:last]
                others = others[joined[group[others]] != joined[group[one]]]
                own = sets[begin[one] : begin[one + 1]]
                for at in range(0, len(others), 256):
                    some = others[at : at + 256]
                    theirs = sets[ts.ragged(begin[some], size[some])]
                    place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                    common = np.add.reduceat(own[place] == theirs, np.r_[0, np.cumsum(size[some])[:-1]], dtype=np.int64)
                    for other in some[100 * common >= similarity.percent * (len(own) + size[some] - common)]:
                        a, b = joined[group[one]], joined[group[other]]
                        if a != b:
                            joined[joined == max(a, b)] = min(a, b)
                            links.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
        return pa.table({"high": pa.array([x[0] for x in links], pa.int64()), "low": pa.array([x[1] for x in links], pa.int64())})

    return look


def crowded_regions(rows: DataFrame) -> DataFrame:
    """Regions of one first value with over ``CROWDED`` documents in several groups, and the largest group of each."""
    sizes = rows.groupBy("tree", "head", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("tree", "head").agg(F.sum("n").alias("n_all"), F.max(F.struct("n", "group")).alias("largest"))
    return largest.where(f"n_all > {CROWDED} and n_all > largest.n").select("tree", "head", "n_all", F.col("largest.n").alias("n_main"), F.col("largest.group").alias("main"))


def in_blocks(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """Deal crowded regions to pairs of blocks, so that any two documents of different groups meet.

    The largest group of a region has blocks of its own, which do not meet each other.
    """
    outside = F.col("group") != F.col("main")
    n_outside, n_main = F.ceil((F.col("n_all") - F.col("n_main")) / CROWDED), F.ceil(F.col("n_main") / CROWDED)
    salt = F.xxhash64("doc_id")
    block = F.when(outside, F.pmod(salt, n_outside)).otherwise(n_outside + F.pmod(salt, n_main)).cast("long")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.when(outside, n_outside + n_main).otherwise(n_outside).cast("long") - 1))
    dealt = rows.join(crowds, ["tree", "head"]).withColumn("block", block).withColumn("other", others)
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).groupBy("tree", "head", "low", "high")


def hub_pairs(rows: DataFrame, crowds: DataFrame, links: DataFrame) -> DataFrame:
    """Pair the documents outside the largest group of a crowded region with its most linked one."""
    degrees = links.select(F.explode(F.array("high", "low")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
    hubs = rows.join(crowds, ["tree", "head"]).where("group = main").join(degrees, "doc_id").groupBy("tree", "head").agg(F.max(F.struct("degree", "doc_id"))["doc_id"].alias("hub"))
    outside = rows.join(crowds, ["tree", "head"]).where("group != main").join(hubs, ["tree", "head"])
    return outside.select(F.greatest("doc_id", "hub").alias("high"), F.least("doc_id", "hub").alias("low")).distinct()


def _by_region(look: Callable[[pa.RecordBatch, Similarity], pa.RecordBatch], similarity: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand whole regions of the sorted trees to ``look``, as many as make ``ROWS_TOGETHER`` rows."""

    def whole(table: pa.Table) -> pa.RecordBatch:
        return look(table.combine_chunks().to_batches()[0], similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows >= ROWS_TOGETHER:
                key = _matrix(held.column("order").combine_chunks(), 4 * DEPTH)[:, :4]
                tree = held.column("tree").to_numpy()
                earlier = np.flatnonzero((key != key[-1]).any(1) | (tree != tree[-1]))
                # A region that is larger than all rows held is continued with its last rows.
                cut = int(earlier[-1]) + 1 if len(earlier) else held.num_rows
                yield whole(held.slice(0, cut))
                held = held.slice(cut if len(earlier) else cut - CROWDED)
        if held is not None and held.num_rows:
            yield whole(held)

    return compare


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ts.runs(batch.column("text")):
                sets, begin = shingle_sets(data, offsets, size)
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), ts.binary_column(sets.view(np.uint8), 8 * begin[:-1], 8 * begin[1:])], names=["of_doc", "shingles"])

    return scan


def _sets_of_pairs(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(1)
            bounds, values = pairs.offsets.to_numpy(), pairs.values
            high, low = values.field("high").to_numpy(), values.field("low").to_numpy()
            for first, last, data, offsets in ts.runs(batch.column(0)):
                sets, begin = shingle_sets(data, offsets, size)
                own = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
                raw = sets.view(np.uint8)
                # A long text with many partners is repeated for each, so batches are cut by bytes.
                filled = np.cumsum(8 * np.diff(begin)[own]) // ts.BATCH_BYTES
                cuts = np.unique(np.r_[0, np.flatnonzero(np.diff(filled)) + 1, len(own)])
                for at, end in zip(cuts[:-1], cuts[1:]):
                    part = own[at:end]
                    span = slice(bounds[first] + at, bounds[first] + end)
                    yield pa.record_batch([pa.array(high[span]), pa.array(low[span]), ts.binary_column(raw, 8 * begin[part], 8 * begin[part + 1])], names=["high", "low", "shingles"])

    return scan


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            links = []
            for high, low, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if waiting is None or waiting[0] != (high, low):
                    waiting = (high, low), own
                    continue
                if overlaps(waiting[1], own, percent):
                    links.append((high, low))
            if links:
                high, low = zip(*links)
                yield pa.record_batch([pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["high", "low"])

    return confirm


def confirmed_links(docs: DataFrame, pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the pairs whose full shingle sets overlap enough."""
    ends = pairs.select("high", "low", F.explode(F.array("high", "low")).alias("doc_id"))
    wanted = ends.groupBy("doc_id").agg(F.collect_list(F.struct("high", "low")).alias("pairs"))
    sets = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "pairs").mapInArrow(_sets_of_pairs(similarity.words), "high long, low long, shingles binary")
    return sets.repartition("high", "low").sortWithinPartitions("high", "low").mapInArrow(_confirmed(similarity.percent), "high long, low long").distinct()


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Group documents whose word shingles nearly agree.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can
    be reached over links) and ``kept`` (it is that document).  Words stand between ASCII white space,
    A-Z in lower case.  Texts without words, null ones included, are linked with nothing, and so
    are rows without an id.  Rows with equal ids are one document with several texts.  Other columns
    are ignored.  ``docs`` must be a stored table.

    Copies of one text may be more like it than like each other.  So each document is first checked
    against the most central candidate of its region, which joins most groups.  Then the documents
    that still have candidates in other groups bring their full sets to their regions, and all such
    pairs are checked there.  In a crowded region, documents outside the largest group are first
    checked against its most linked document; those still outside are compared with the whole region.
    """
    ts.bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, code long, code_2 long, orders binary, sketch binary"
    signed = stored(docs.mapInArrow(_signatures(similarity.words), columns), "signatures")
    same_set = ["n_shingles", "code", "code_2"]
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    first = stored(sets.groupBy(*same_set).agg(F.min("doc_id").alias("same_as")), "distinct-sets")
    single = sets.join(first.withColumnRenamed("same_as", "doc_id"), [*same_set, "doc_id"]).dropDuplicates([*same_set, "doc_id"])
    trees = F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), i -> struct(i as tree, substring(orders, i * {4 * DEPTH} + 1, {4 * DEPTH}) as order))"))
    forest = stored(single.select("doc_id", "n_shingles", "sketch", trees.alias("at")).select("at.*", "doc_id", "n_shingles", "sketch").repartitionByRange("tree", "order").sortWithinPartitions("tree", "order", "doc_id"), "forest")

    def in_regions(rows: DataFrame, look: Callable, fields: str, *more: str) -> DataFrame:
        ordered = rows.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order", "doc_id")
        return ordered.select("tree", "order", "doc_id", "n_shingles", "sketch", "group", *more).mapInArrow(_by_region(look, similarity), fields)

    central = in_regions(forest.withColumn("group", F.col("doc_id")), central_partners, "doc_id long, partner long, score long")
    central = central.groupBy("doc_id").agg(F.max(F.struct("score", (-F.col("partner")).alias("partner"))).alias("best")).select("doc_id", (-F.col("best.partner")).alias("partner"))
    pairs = stored(central.select(F.greatest("doc_id", "partner").alias("high"), F.least("doc_id", "partner").alias("low")).distinct(), "pairs")
    links = stored(confirmed_links(docs, pairs, similarity), "confirmed")

    def with_groups(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = forest.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id")).withColumn("head", F.substring("order", 1, 4))
        return rows, stored(crowded_regions(rows), "crowded")

    groups = connected_components(links)
    grouped, crowds = with_groups(groups)
    if not crowds.isEmpty():
        links = stored(links.union(confirmed_links(docs, stored(hub_pairs(grouped, crowds, links), "hub-pairs"), similarity)), "confirmed")
        groups = connected_components(links)
        grouped, crowds = with_groups(groups)
    in_crowds = in_blocks(grouped, crowds).applyInArrow(_apart_in_blocks(similarity), "doc_id long")
    apart = stored(in_regions(grouped, documents_apart, "doc_id long").union(in_crowds).distinct(), "apart")
    if not apart.isEmpty():
        sets = docs.join(apart, "doc_id").mapInArrow(_sets(similarity.words), "of_doc long, shingles binary")
        grouped = grouped.join(sets, F.col("doc_id") == F.col("of_doc"))
        more = in_regions(grouped, links_between_groups, "high long, low long", "shingles")
        in_crowds = in_blocks(grouped, crowds).applyInArrow(_links_in_blocks(similarity), "high long, low long")
        groups = connected_components(links.union(more).union(in_crowds))
    first = first.join(groups, F.col("same_as") == F.col("node"), "left").select(*same_set, F.coalesce("component", "same_as").alias("component_id"))
    # Rows that share an id share its component.
    named = signed.select("doc_id", *same_set).join(first, same_set, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each set of repeated rows.

    Rows without an id stay, since they are linked with nothing.  All columns are returned as they are.
    """
    kept = near_duplicates(docs, similarity).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    # The whole row in one column, so no names clash.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("own_id"))
    found = rows.join(kept, F.col("own_id") == F.col("kept_id"), "left").where("own_id is null or kept_id is not null")
    repeated = F.row_number().over(Window.partitionBy("own_id", F.xxhash64("doc.text")).orderBy(F.lit(0)))
    return found.withColumn("copy", repeated).where("copy = 1 or own_id is null").select("doc.*")
