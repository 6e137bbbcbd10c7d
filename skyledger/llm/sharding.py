"""Sharding documents along a Hilbert curve, so that files can be skipped by several columns.

Source, language and size are quantised to a few bits each.  A Hilbert curve visits the cells of
that cube so that neighbours on the curve are neighbours in every dimension.  Documents are sorted
by their cell's place on the curve and cut into runs of equal bytes; each shard then spans
a small range of every dimension, and Parquet statistics let readers skip the others.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.session import checkpoint_root

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
BITS = 5


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each cell; ``axes`` has a row of coordinates per dimension.

    Skilling's transform: undo the turns of the curve from the top bit down, Gray-encode, and
    interleave the bits.
    """
    x = axes.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= (x[-1] >> bit & 1) * ((1 << bit) - 1)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


@F.pandas_udf(LongType())
def curve_place(source: pd.Series, lang: pd.Series, scale: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([source, lang, scale]), BITS))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve with nearly equal bytes.

    Returns a row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``source``, ``lang``, ``curve`` (place on the curve), ``shard`` and ``slot``, which numbers a
    shard's documents from 0.  A null text counts as empty; null sources and languages have cells of
    their own hash.  Repeated rows are placed each on their own; an empty table gives no rows.

    A range shuffle sorts narrow rows; each task numbers its own rows, and only one total per task,
    a number bounded by the partition count, is summed up and broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << BITS))
    scale = F.least(F.lit((1 << BITS) - 1), F.floor(2 * F.log2(size / ROW_BYTES)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("code"), curve_place(cell("source"), cell("lang"), scale).alias("curve"))
    order = ["curve", "source", "lang", "size", "code", "doc_id"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    path = f"{checkpoint_root(docs.sparkSession)}/curve-order-{uuid.uuid4().hex}"
    placed.write.parquet(path)
    placed = docs.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({"bytes_before": F.coalesce(F.sum("size").over(inside), F.lit(0)), "rows_before": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = parts.select(F.col("part").alias("of_part"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("part_bytes"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("part_rows"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    placed = placed.join(F.broadcast(parts), F.col("part") == F.col("of_part"))
    middle = F.col("part_bytes") + F.col("bytes_before") + F.col("size") / 2
    placed = placed.select("doc_id", "size", "text_crc32", "source", "lang", "curve", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("all_bytes"))).cast("int").alias("shard"), (F.col("part_rows") + F.col("rows_before")).alias("rank"))
    starts = placed.groupBy(F.col("shard").alias("of_shard")).agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(starts), F.col("shard") == F.col("of_shard")).withColumn("slot", F.col("rank") - F.col("first")).drop("rank", "first", "of_shard")
