"""Curated tables kept beside the raw layer: validated rows and the current reading per station-hour.

``split_quarantine`` writes each raw batch day's distinct rows either to
``weather_accepted`` or, with the first rule they fail, to
``weather_quarantine``.  ``merge_current_observations`` folds raw batches not
merged yet into ``current_observations``, a state table keyed by (city, hour)
and partitioned by the hour's UTC day: per key the newest delivery wins and
the version count grows.  Both rewrite only the partitions their input touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.functions import weather as W
from skyledger.operators.revisions import consolidated_readings, newest_delivery, quarantine_bad_rows
from skyledger.plans.incremental import run_label, run_recorded
from skyledger.plans.lake import Lake, stable


def split_quarantine(lake: Lake, run_ts: dt.datetime, batch_days: list[dt.date] | None = None) -> DataFrame:
    """Validate raw rows of the given batch days (default: days not split yet) into accepted and quarantined.

    Returns the quarantined rows written by this call.
    """

    def select() -> DataFrame:
        held = lake.read("weather_raw").select("batch_day").distinct()
        if batch_days is not None:
            return held.where(F.col("batch_day").isin(batch_days))
        done = lake.partitions_of("weather_accepted").unionByName(lake.partitions_of("weather_quarantine"))
        return held.join(done.distinct(), "batch_day", "left_anti")

    def apply(days: DataFrame) -> None:
        raw = lake.rows_of("weather_raw", days, "batch_day")
        tagged = stable(quarantine_bad_rows(raw, lake.read("locations")))
        parts = days.select("batch_day")
        lake.replace_partitions("weather_accepted", tagged.where(F.col("reason").isNull()).drop("reason"), parts)
        lake.replace_partitions("weather_quarantine", tagged.where(F.col("reason").isNotNull()), parts)

    days = run_recorded(lake, "quarantine", run_label(run_ts), select, apply)
    return lake.rows_of("weather_quarantine", days.distinct(), "batch_day")


def curated_rows(lake: Lake) -> DataFrame:
    """The accepted and the quarantined table as one, each row with its ``target``."""
    accepted = lake.read("weather_accepted").select(F.lit("accepted").alias("target"), "*", F.lit(None).cast("string").alias("reason"))
    return accepted.unionByName(lake.read("weather_quarantine").select(F.lit("quarantined").alias("target"), "*"))


def merge_current_observations(lake: Lake, run_ts: dt.datetime, batches: Column | None = None) -> DataFrame:
    """Merge raw batches not merged yet into the current-state table; returns the whole state table.

    ``batches`` may restrict a run by ``ingested_at`` and ``batch_day``; older batches may follow newer ones.

    A batch is merged once: the run records the batch stamps it merges, and the
    next run selects only stamps absent from every earlier record.  The merged state is
    stored before the table changes, so a restarted run counts no version twice.
    """

    def select() -> DataFrame:
        stamps = _unmerged_batches(lake, "current")
        return stamps if batches is None else stamps.where(batches)

    def merged_state(batches: DataFrame) -> DataFrame:
        new = (
            lake.read("weather_raw")
            .join(batches, ["ingested_at", "batch_day"], "left_semi")
            .where(F.col("city").isNotNull() & F.col("date").isNotNull())
            .select("city", "date", "ingested_at", "batch_day",
                    *[W.clean(v).alias(v) for v in config.VARIABLES], F.lit(1).cast("long").alias("versions"))
            .withColumn("obs_day", W.utc_day("date"))
        )
        touched = new.select("obs_day").distinct()
        old = lake.read("current_observations").join(touched, "obs_day", "left_semi")
        both = old.select(*new.columns).unionByName(new)
        merged = newest_delivery(both, ["city", "date", "obs_day"], F.sum("versions").alias("versions"))
        return merged.select(*schemas.column_names(schemas.CURRENT_OBSERVATIONS))

    def apply(state: DataFrame) -> None:
        lake.replace_partitions("current_observations", state)

    run_recorded(lake, "current", run_label(run_ts), select, apply, merged_state)
    return lake.read("current_observations").drop("obs_day")


def merge_consolidated_readings(lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Bring the table of consolidated readings up to date with raw batches not merged yet; returns it whole.

    The days that a new batch touches are consolidated anew from all their raw rows, so neither the
    order of batches nor a repeated one matters.
    """

    def apply(batches: DataFrame) -> None:
        raw = lake.read("weather_raw")
        new = raw.join(batches, ["ingested_at", "batch_day"], "left_semi").select(W.report_day("date").alias("day"))
        # Bounded by the calendar.
        days = {r[0] for r in new.distinct().collect() if r[0] is not None}
        rows = consolidated_readings(raw.where(W.on_report_days("date", days)))
        lake.replace_partitions("consolidated_readings", rows.withColumn("day", W.report_day("date")))

    run_recorded(lake, "consolidate", run_label(run_ts), lambda: _unmerged_batches(lake, "consolidate"), apply)
    return lake.read("consolidated_readings").drop("day")


def _unmerged_batches(lake: Lake, job: str) -> DataFrame:
    """Stamps of the raw batches that no finished run of ``job`` has recorded."""
    stamps = lake.read("weather_raw").select("ingested_at", "batch_day").distinct()
    done = _done_selections(lake, job)
    if not done:
        return stamps
    merged = lake.spark.read.parquet(*done).select("ingested_at", "batch_day")
    return stamps.join(merged, ["ingested_at", "batch_day"], "left_anti")


def _done_selections(lake: Lake, job: str) -> list[str]:
    base = f"{lake.root}/_runs/{job}"
    fs, jpath = lake._fs(base)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        run = status.getPath()
        if fs.exists(run.suffix("/_DONE")):
            out.append(run.toString() + "/intent.parquet")
    return out
