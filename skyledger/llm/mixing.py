"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words.  Whole epochs of the source come first; the rest of the budget
is filled with documents drawn without replacement, where better documents are likelier.  Every
document draws an exponential key divided by its quality weight; the documents with the smallest
keys are taken until their words fill the budget.  Since keys are sorted, the choice comes down to
one cutoff for each source, found without sorting a source in one task: keys fall into ranges, the
ranges' words are summed, and only the range that crosses the budget is looked at row by row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.quality import word_list
from skyledger.session import checkpoint_root

#: Key ranges per source.  The rows of one range of one source are sorted in one task.
KEY_RANGES = 4096
#: With more sources than this, their plan is joined by a shuffle instead of a broadcast.
MAX_BROADCAST_SOURCES = 100_000


def with_draws(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``size`` (words), and ``draw``: the sampling key with the row's hash, which breaks ties.

    The quality weight is the share of distinct words, at least a tenth.  The key comes from the
    row's id and text alone, so reruns agree.
    """
    words = word_list(F.col("text"))
    df = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), words.alias("words"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("code"))
    weight = F.greatest(F.lit(0.1), F.size(F.array_distinct("words")) / F.greatest(F.lit(1), F.size("words")))
    uniform = (F.shiftrightunsigned("code", 11) + 1) / F.lit(float(1 << 53))
    return df.select("doc", "source", F.size("words").cast("long").alias("size"), F.struct((-F.log(uniform) / weight).alias("key"), F.col("code")).alias("draw"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Share all words among sources by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has a row per source: ``source``, ``source_size``.  Weights repeat over the sources in
    code point order, null last.  What a full source can't take is shared among the others by
    weight.  Sources fill up in the order of limit over weight, so the level at which the rest stay
    below their limits follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    repeated = F.array(*(F.lit(float(w)) for w in weights))
    df = sizes.withColumn("weight", F.get(repeated, (F.row_number().over(by_name) - 1) % len(weights))).withColumn("most", max_epochs * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    df = df.withColumn("level", left / F.sum("weight").over(later))
    level = F.min(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return df.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * level, F.col("most").cast("double"))).alias("target"))


def mixing_plan(drawn: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """A row per source: its size, target, whole ``epochs`` and the ``cutoff`` draw of the rest."""
    key_range = F.floor(KEY_RANGES * (1 - F.exp(-F.col("draw.key")))).cast("int")
    rows = drawn.select("source", "size", "draw", key_range.alias("range"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    before = F.coalesce(F.sum("range_size").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    crossing = (
        ranges.withColumn("before", before)
        .join(targets.select(F.col("source").alias("name"), "rest"), F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") > 0))
        .groupBy("source")
        .agg(F.max(F.struct("range", "before", "rest")).alias("at"))
        .select(F.col("source").alias("name"), "at.*")
        .withColumnRenamed("range", "crossed")
    )
    # Documents of the crossing range, in the order of their draws: the one in whose middle the
    # budget ends or before it is the last one taken.
    ordered = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        rows.join(crossing, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("crossed")))
        .withColumn("middle", F.col("before") + F.sum("size").over(ordered) - F.col("size") / 2)
        .groupBy("source")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last"), F.min("draw").alias("first"))
        .select(F.col("source").alias("name"), "last", "first")
    )
    joined = targets.join(last, F.col("source").eqNullSafe(F.col("name")), "left")
    # Without a document of the crossing range, all draws before that range are taken.
    return joined.select(F.col("source").alias("of_source"), "source_size", "target", "epochs", F.coalesce("last", F.col("first")).alias("cutoff"), F.col("last").isNotNull().alias("inclusive"))


def mix_sources(drawn: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Tell how often the mix takes each document of ``with_draws``.

    Adds ``source_size``, ``target`` (both of the source) and ``copies``.  Null texts have no words
    and are taken like others of size 0; a null source is a source of its own.  Repeated rows
    have equal draws and share their fate.  An empty table gives an empty mix.
    """
    path = f"{checkpoint_root(drawn.sparkSession)}/mixing-plan-{uuid.uuid4().hex}"
    mixing_plan(drawn, weights, max_epochs).write.parquet(path)
    plan = drawn.sparkSession.read.parquet(path)
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    taken = F.when(F.col("inclusive"), F.col("draw") <= F.col("cutoff")).otherwise(F.col("draw") < F.col("cutoff"))
    copies = (F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")).cast("int")
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies).drop("of_source", "epochs", "cutoff", "inclusive")
