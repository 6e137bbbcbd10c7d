"""Hard negatives for contrastive training: the rows most like an anchor that belong to another class.

Vectors become whole numbers, and every score is an exact integer inner product.  To score few of
them, each vector also gets rotated one-bit codes: the signs of the rotated vector, then the signs
of what those leave over under another rotation, and so on, each with the stored alignment of code
and vector.  Bit counts against an anchor estimate the score; by the Cauchy-Schwarz inequality the
norm of the last remainder bounds the error.  A row is scored only if its interval reaches the
results that the task holds already, so nothing is lost to the estimate.

Anchors are taken in blocks of bounded size, each compared with all rows where these lie; the rows
themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import stored
from skyledger.session import checkpoint_root

#: One-bit codes per vector.  Each leaves about 0.6 of the remaining norm over.
CODES = 3
#: Bits of an anchor's rotated components when it is compared with codes.
PLANES = 6
#: Anchors that are sent to all tasks at once: a few MB.
ANCHOR_BLOCK = 8192
#: Anchors and rows that a task compares in one step.
STEP_ANCHORS, STEP_ROWS = 512, 4096


@dataclass(frozen=True)
class Mining:
    """Negatives score between ``low`` and ``high`` percent of a positive, whose ``positives`` best count."""

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def rotations(width: int) -> np.ndarray:
    """One fixed random rotation per code; the same in every worker."""
    rng = np.random.default_rng(11)
    return np.stack([np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(CODES)])


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs (row, code, 64-bit word), the alignment with each code, and the norm of the remainder."""
    rows, width = vectors.shape
    words = -(-width // 64)
    packed = np.zeros((rows, CODES, words * 8), np.uint8)
    alignment = np.zeros((rows, CODES))
    rest = vectors.astype(float)
    for k, turn in enumerate(rotations(width)):
        signs = rest @ turn > 0
        unit = np.where(signs, 1.0, -1.0) / np.sqrt(width)
        bits = np.packbits(signs, axis=1, bitorder="little")
        packed[:, k, : bits.shape[1]] = bits
        code = unit @ turn.T
        alignment[:, k] = np.einsum("ij,ij->i", rest, code)
        rest -= alignment[:, k, None] * code
    return packed.view(np.uint64), alignment, np.linalg.norm(rest, axis=1)


class AnchorPlanes:
    """Anchors rotated and cut into bit planes, so that bit counts give their products with codes."""

    def __init__(self, vectors: np.ndarray):
        count, width = vectors.shape
        self.width, self.norm = width, np.linalg.norm(vectors.astype(float), axis=1)
        self.planes, self.low, self.step, self.error, self.level_sum = [], [], [], [], []
        for turn in rotations(width):
            turned = vectors @ turn
            low = turned.min(1)
            step = np.maximum((turned.max(1) - low) / ((1 << PLANES) - 1), 1e-12)
            level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
            packed = np.zeros((PLANES, count, -(-width // 64) * 8), np.uint8)
            for p in range(PLANES):
                bits = np.packbits(level >> p & 1, axis=1, bitorder="little")
                packed[p, :, : bits.shape[1]] = bits
            self.planes.append(packed.view(np.uint64))
            self.low.append(low)
            self.step.append(step)
            self.error.append(np.linalg.norm(turned - low[:, None] - level * step[:, None], axis=1))
            self.level_sum.append(level.sum(1, dtype=np.int64))

    def intervals(self, some: slice, codes: np.ndarray, alignment: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated score of each anchor with each row, and how far the true one may lie from it."""
        estimate = np.zeros((len(self.norm[some]), len(codes)), np.float32)
        slack = np.outer(self.norm[some], remainder).astype(np.float32)
        for k in range(CODES):
            hits = np.zeros(estimate.shape, np.int32)
            for p in range(PLANES):
                for w in range(codes.shape[2]):
                    both = self.planes[k][p, some, w, None] & codes[None, :, k, w]
                    hits += np.bitwise_count(both).astype(np.int32) << p
            ones = np.bitwise_count(codes[:, k]).sum(1).astype(np.int64)
            # Product of the anchor's levels with signs of +1 and -1.
            signed = self.step[k][some, None] * (2 * hits - self.level_sum[k][some, None]) + self.low[k][some, None] * (2 * ones - self.width)
            estimate += signed / np.sqrt(self.width) * alignment[None, :, k]
            slack += np.outer(self.error[k][some], np.abs(alignment[:, k]))
        # Room for rounding in single precision.
        return estimate, slack * 1.001 + np.abs(estimate) * 1e-5 + 1


def best(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` first rows of each key: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, keys))
    ranked = keys[order]
    start = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)])
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
    return order[rank < keep]


class Held:
    """The best results so far for each of some keys."""

    def __init__(self, keys: int, keep: int):
        self.keep, self.floor = keep, np.full(keys, np.iinfo(np.int64).min)
        self.key = self.score = self.id = np.zeros(0, np.int64)

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(key):
            return
        key, score, ids = (np.concatenate(x) for x in ((self.key, key), (self.score, score), (self.id, ids)))
        chosen = best(key, score, ids, self.keep)
        self.key, self.score, self.id = key[chosen], score[chosen], ids[chosen]
        full = np.bincount(self.key, minlength=len(self.floor)) == self.keep
        lowest = np.full(len(self.floor), np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.key, self.score)
        self.floor[full] = lowest[full]


def exact_scores(anchors: np.ndarray, rows: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), np.int64)
    for at in range(0, len(a), 65536):
        part = slice(at, at + 65536)
        out[part] = np.einsum("ij,ij->i", anchors[a[part]], rows[r[part]])
    return out


def _search(anchor_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, mining: Mining, positives: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of a task for each anchor: of its own label, or in the ranges that ``positives`` give.

    ``positives`` holds the scores of each anchor's positives, -1 where there is none: no negative
    can lie between half and most of a score below zero.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, count = AnchorPlanes(vectors), len(anchor_ids)
        places = 1 if positives is None else positives.shape[1]
        held = Held(count * places, mining.positives if positives is None else mining.negatives)
        if positives is not None:
            least, most = -(-positives * mining.low // 100), positives * mining.high // 100
            least[positives < 0], most[positives < 0] = 1, 0
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(at, STEP_ROWS)
                ids, label = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                rows = part.column("whole").flatten().to_numpy().reshape(len(ids), -1)
                codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint64).reshape(len(ids), CODES, -1)
                alignment = part.column("alignment").flatten().to_numpy().reshape(len(ids), CODES)
                remainder = part.column("remainder").to_numpy()
                for first in range(0, count, STEP_ANCHORS):
                    some = slice(first, first + STEP_ANCHORS)
                    estimate, slack = planes.intervals(some, codes, alignment, remainder)
                    same = labels[some, None] == label[None, :]
                    if positives is None:
                        wanted = same & (anchor_ids[some, None] != ids[None, :])
                        wanted &= estimate + slack >= held.floor[some, None]
                        a, r = np.nonzero(wanted)
                        a += first
                        held.add(a, exact_scores(vectors, rows, a, r), ids[r])
                        continue
                    # A result must beat what is held for one positive at least, and lie in its range.
                    floor = np.maximum(held.floor.reshape(count, places)[some], least[some])
                    floor = np.where(most[some] >= least[some], floor, np.iinfo(np.int64).max).min(1)
                    wanted = ~same & (estimate + slack >= floor[:, None]) & (estimate - slack <= most[some].max(1)[:, None])
                    a, r = np.nonzero(wanted)
                    a += first
                    score = exact_scores(vectors, rows, a, r)
                    for place in range(places):
                        fits = np.flatnonzero((score >= least[a, place]) & (score <= most[a, place]))
                        held.add(a[fits] * places + place, score[fits], ids[r[fits]])
        yield pa.record_batch([pa.array(held.key // places), pa.array(held.key % places), pa.array(held.score), pa.array(held.id)], names=["anchor", "place", "score", "found"])

    return search


def encode_vectors(table: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with their codes: (vec_id, label, whole, codes, alignment, remainder)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # Shorter vectors are compared over the components that both have.
    width = rows.select(F.greatest(F.lit(1), F.max(F.size("embedding")))).first()[0] or 1
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width - F.size("embedding")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, alignment, remainder = one_bit_codes(batch.column(2).flatten().to_numpy().reshape(batch.num_rows, width))
                size = codes[0].nbytes
                packed = codes.tobytes()
                yield pa.record_batch(
                    [*batch.columns, pa.array([packed[i : i + size] for i in range(0, len(packed), size)], pa.binary()), pa.array(list(alignment), pa.list_(pa.float64())), pa.array(remainder)],
                    names=["vec_id", "label", "whole", "codes", "alignment", "remainder"],
                )

    prepared = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), padded.alias("whole"))
    return prepared.mapInArrow(encode, "vec_id long, label long, whole array<long>, codes binary, alignment array<double>, remainder double")


def _first_of_each(found: DataFrame, keep: int) -> DataFrame:
    """Reduce what the tasks found to the ``keep`` best rows of each anchor and place, in order."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("under"), "found")))
    return found.groupBy("anchor", "place").agg(F.slice(ordered, 1, keep).alias("best"))


def mine_hard_negatives(table: DataFrame, anchors: Column, mining: Mining = Mining()) -> DataFrame:
    """For each row that ``anchors`` selects and each of its positives, the best fitting rows of other labels.

    ``table`` holds ``vec_id``, ``label`` and ``embedding``.  Components are scaled and rounded down
    to whole numbers; scores must fit 64 bits.  An anchor's positives are the best other rows of its
    label.  Its negatives for one of them are the best rows of other labels that score between
    ``low`` and ``high`` percent of it.  Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id, label, vector or component, or one that isn't finite,
    take no part.  Rows that repeat an id are other rows to all anchors but that id's, and one of
    them is the anchor.  An anchor without fitting rows has no results.  Other columns are ignored.
    """
    rows = stored(encode_vectors(table, mining.scale), "vector-codes")
    spark, path = table.sparkSession, f"{checkpoint_root(table.sparkSession)}/hard-negatives-{uuid.uuid4().hex}"
    chosen = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("row"))
    blocks = max(1, -(-chosen.count() // (ANCHOR_BLOCK // 2)))
    # Blocks by hash are half full on average, so even the largest stays within its bound.
    chosen = stored(chosen.select("vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")), "anchors")
    fields = "anchor long, place long, score long, found long"
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    empty.write.parquet(f"{path}/none")
    written = [f"{path}/none"]
    for block in range(blocks):
        part = chosen.where(F.col("block") == block).orderBy("vec_id").toArrow()
        if not part.num_rows:
            continue
        part = part.combine_chunks()
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        vectors = part["whole"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        near = rows.select("vec_id", "label", "whole", "codes", "alignment", "remainder")
        positive = _first_of_each(near.mapInArrow(_search(ids, labels, vectors, mining, None), fields), mining.positives).collect()
        scores = np.full((len(ids), mining.positives), -1)
        found = []
        for r in positive:
            for place, one in enumerate(r["best"]):
                scores[r["anchor"], place] = -one["under"]
                found.append((r["anchor"], place, int(ids[r["anchor"]]), one["found"], -one["under"]))
        if not found:
            continue
        named = spark.createDataFrame(found, "anchor long, place long, anchor_id long, positive_id long, positive_score long")
        negative = _first_of_each(near.mapInArrow(_search(ids, labels, vectors, mining, scores), fields), mining.negatives)
        result = negative.join(named, ["anchor", "place"]).select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "one"))
        written.append(f"{path}/{block}")
        result.select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("one.found").alias("negative_id"), "positive_score", (-F.col("one.under")).alias("negative_score")).write.parquet(written[-1])
    return spark.read.schema(empty.schema).parquet(*written)
