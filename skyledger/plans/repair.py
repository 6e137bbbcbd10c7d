"""Backfill and rebuild jobs: fill missing days, refetch days, or rebuild from stored raw rows.

A request's whole window is handled as one set of jobs.  Filling batch day D
changes reporting days D and D+1 (a UTC day spans two UTC+8 days), so both are
recomputed from all their cleaned rows, without the readiness gate, and
replace whatever the daily layer held for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather as W
from skyledger.operators import quality
from skyledger.operators.enrich import silver_enrich
from skyledger.plans.backfill import backfill_window, fetched_rows, planned_days
from skyledger.plans.incremental import rewrite_cleaned, rollup_days, run_label, run_recorded
from skyledger.plans.lake import Lake, stable


def _window_days(lake: Lake, request_id: int) -> DataFrame:
    requests = lake.read("backfill_requests").where(F.col("request_id") == F.lit(request_id))
    return planned_days(backfill_window(requests)).select("day")


def request_mode(lake: Lake, request_id: int) -> str | None:
    requests = lake.read("backfill_requests").where(F.col("request_id") == F.lit(request_id))
    row = backfill_window(requests).select("mode").first()
    return row["mode"] if row else None


def _affected_days(fetched_days: DataFrame) -> DataFrame:
    """Reporting days d and d+1 of every fetched batch day d."""
    return fetched_days.select(
        F.explode(F.array(F.col("day"), F.date_add("day", 1))).alias("day")
    ).distinct()


def recompute_daily(lake: Lake, fetched_days: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Replace the daily rows that depend on the given batch days; returns the reporting days affected."""
    affected = stable(_affected_days(fetched_days))
    rows = stable(rollup_days(lake, affected, W.ts_literal(run_ts)))
    lake.replace_partitions("weather_daily", rows, affected)
    return affected


def _audit_days(lake: Lake, rows: DataFrame, run_ts: dt.datetime) -> None:
    """Log the five checks for each landed day, its rows taken as one batch."""
    report = quality.quality_report(rows, lake.read("locations"))
    lake.append("run_audit", stable(quality.audit_rows(report, run_ts).coalesce(1)))


def log_checks(lake: Lake, rows: DataFrame, run_ts: dt.datetime) -> None:
    """Log the five checks for each batch day, all its rows taken as one batch whenever they were delivered.

    A check that the log already holds for this run time and day is not logged again.
    """
    batches = rows.withColumn("ingested_at", W.local_midnight("batch_day"))
    report = quality.audit_rows(quality.quality_report(batches, lake.read("locations")), run_ts)
    logged = lake.read("run_audit").where(F.col("run_at") == W.ts_literal(run_ts)).select("stage", "batch_day")
    lake.append("run_audit", stable(report.join(logged, ["stage", "batch_day"], "left_anti")))


def _land(lake: Lake, request_id: int, run_ts: dt.datetime, force: bool) -> DataFrame:
    def select() -> DataFrame:
        days = _window_days(lake, request_id)
        if not force:
            held = lake.read("weather_raw").select(F.col("batch_day").alias("day")).distinct()
            days = days.join(held, "day", "left_anti")
        landed = fetched_rows(lake.read("payloads"), lake.read("locations"), days)
        return landed.select(F.col("batch_day").alias("day")).distinct()

    def apply(days: DataFrame) -> None:
        rows = stable(fetched_rows(lake.read("payloads"), lake.read("locations"), days))
        partitions = days.select(F.col("day").alias("batch_day"))
        lake.replace_partitions("weather_raw", rows, partitions)
        enriched = silver_enrich(rows, run_ts)
        batches = rows.select("ingested_at", "batch_day").distinct()
        if force:
            replace_cleaned_days(lake, days, enriched)
        else:
            rewrite_cleaned(lake, batches, enriched)
        recompute_daily(lake, days, run_ts)
        _audit_days(lake, rows, run_ts)

    # Each mode finishes its own interrupted runs: they treat the cleaned rows of a day differently.
    mode = "force" if force else "missing"
    days = run_recorded(lake, f"backfill_{mode}", run_label(run_ts, f"{mode}-{request_id}"), select, apply)
    return lake.rows_of("weather_daily", _affected_days(days), "day")


def replace_cleaned_days(lake: Lake, days: DataFrame, enriched: DataFrame) -> DataFrame:
    """Make the cleaned rows of the given batch days exactly ``enriched``; other batch days are untouched."""
    enriched = stable(enriched)
    batch_days = F.broadcast(days.select(F.col("day").alias("batch_day")))
    old_parts = lake.read("weather_cleaned").join(batch_days, "batch_day", "left_semi").select("batch_day", "day")
    partitions = stable(old_parts.unionByName(enriched.select("batch_day", "day")).distinct())
    lake.replace_partitions("weather_cleaned", enriched, partitions)
    return enriched


def backfill_missing(lake: Lake, request_id: int, run_ts: dt.datetime) -> DataFrame:
    """Land the request's days that the raw layer lacks through every layer; returns recomputed daily rows.

    A day without any usable payload is skipped.  A rerun selects nothing.
    """
    return _land(lake, request_id, run_ts, force=False)


def backfill_force(lake: Lake, request_id: int, run_ts: dt.datetime) -> DataFrame:
    """Refetch every day of the request, replacing its raw and cleaned rows; returns recomputed daily rows.

    A request flagged to skip the raw layer is a rebuild instead.
    """
    if request_mode(lake, request_id) == "rebuild":
        rebuild_from_bronze(lake, request_id, run_ts)
        days = _window_days(lake, request_id).join(
            lake.read("weather_raw").select(F.col("batch_day").alias("day")).distinct(), "day", "left_semi"
        )
        return lake.rows_of("weather_daily", _affected_days(days), "day")
    return _land(lake, request_id, run_ts, force=True)


def _rebuild_days(lake: Lake, days: DataFrame, run_ts: dt.datetime) -> DataFrame:
    raw = lake.rows_of_days("weather_raw", "batch_day", days.select(F.col("day").alias("batch_day")))
    replace_cleaned_days(lake, days, silver_enrich(raw, run_ts))
    recompute_daily(lake, days, run_ts)
    return raw


def rebuild_from_bronze(lake: Lake, request_id: int, run_ts: dt.datetime) -> DataFrame:
    """Rebuild cleaned rows and daily summaries of the request's days from stored raw rows.

    The raw layer is not changed.  Returns the new cleaned rows.
    """

    def select() -> DataFrame:
        held = lake.read("weather_raw").select(F.col("batch_day").alias("day")).distinct()
        return _window_days(lake, request_id).join(held, "day", "left_semi")

    def apply(days: DataFrame) -> None:
        _rebuild_days(lake, days, run_ts)

    days = run_recorded(lake, "rebuild", run_label(run_ts, f"rebuild-{request_id}"), select, apply)
    return lake.rows_of("weather_cleaned", days.select(F.col("day").alias("batch_day")).distinct(), "batch_day")


def rebuild_and_check(lake: Lake, run_ts: dt.datetime, first: dt.date | None = None,
                      last: dt.date | None = None) -> DataFrame:
    """Rebuild every stored batch day from ``first`` to ``last`` (default: all), then check each.

    The raw layer is not changed, and a failed check stops nothing.  Returns the logged checks, five a day.
    """

    def select() -> DataFrame:
        held = lake.read("weather_raw").select(F.col("batch_day").alias("day")).distinct()
        after = F.lit(True) if first is None else F.col("day") >= F.lit(first)
        return held.where(after if last is None else after & (F.col("day") <= F.lit(last)))

    def apply(days: DataFrame) -> None:
        log_checks(lake, _rebuild_days(lake, days, run_ts), run_ts)

    days = run_recorded(lake, "rebuild_check", run_label(run_ts), select, apply)
    checks = lake.rows_of("run_audit", days.select(F.col("day").alias("batch_day")).distinct(), "batch_day")
    return checks.where(F.col("run_at") == W.ts_literal(run_ts))
