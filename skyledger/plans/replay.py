"""Replaying scheduled daily runs over stored raw batches, as one plan instead of a loop.

Runs in batch-day order load a reporting day once, at the first batch day by
which it has gathered ``gate`` cleaned rows, and never touch it again.  That
first batch day is found with a running count per reporting day, so the whole
replay is a handful of aggregates and one join, whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import weather as W
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.layers import default_gate
from skyledger.operators.rollup import finish_rollup, rollup_partials


def daily_run_replay(raw: DataFrame, locations: DataFrame, gate=None) -> DataFrame:
    """The daily layer that day-by-day scheduled runs over ``raw`` would leave, starting empty."""
    gate = default_gate(locations) if gate is None else F.lit(gate)
    cleaned = silver_enrich(raw, transformed_at=W.day_start("batch_day"))
    per_batch_day = cleaned.where(F.col("day").isNotNull()).groupBy("day", "batch_day").agg(
        F.count("*").alias("_n")
    )
    running = Window.partitionBy("day").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, 0)
    loads = (
        per_batch_day.withColumn("_cum", F.sum("_n").over(running))
        .where(F.col("_cum") >= gate)
        .groupBy("day")
        .agg(F.min("batch_day").alias("load_day"))
    )
    rows = (
        cleaned.where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .join(loads, "day")
        .where(F.col("batch_day") <= F.col("load_day"))
    )
    partials = rollup_partials(rows, ["city", "day", "load_day"])
    return finish_rollup(partials, W.day_start("load_day"))
