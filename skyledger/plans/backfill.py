"""Backfill requests: resolving windows, planning days, and running missing, force and rebuild modes.

A request selects days either as "the last N days before today" or as a start
day with an optional end day (yesterday when absent).  Planning is a plan over
all requests at once; running a request handles its whole window as one set of
Spark jobs, never a loop of per-day jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather as W
from skyledger.operators import quality
from skyledger.sources import payloads as P


def backfill_window(requests: DataFrame) -> DataFrame:
    """Each request resolved to first and last day and a mode, or marked invalid."""
    last = F.col("last_days")
    yesterday = F.date_sub("today", 1)
    by_last = last.isNotNull()
    start = F.when(by_last & (last >= 1), F.date_sub("today", last)).when(
        ~by_last & F.col("start_day").isNotNull(), F.col("start_day")
    )
    end = F.when(by_last & (last >= 1), yesterday).when(
        ~by_last & F.col("start_day").isNotNull(), F.coalesce("end_day", yesterday)
    )
    resolved = requests.select("request_id", start.alias("_s"), end.alias("_e"), "force", "skip_bronze")
    valid = F.coalesce(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")), F.lit(False))
    mode = F.when(F.col("skip_bronze"), "rebuild").when(F.col("force"), "force").otherwise("missing")
    return resolved.select(
        "request_id",
        F.when(valid, F.col("_s")).alias("start_day"),
        F.when(valid, F.col("_e")).alias("end_day"),
        valid.alias("valid"),
        mode.alias("mode"),
    )


def planned_days(windows: DataFrame) -> DataFrame:
    """Every day of each valid window, both ends included."""
    return windows.where(F.col("valid")).select(
        "request_id", "mode", F.explode(F.sequence("start_day", "end_day")).alias("day")
    )


def backfill_plan(requests: DataFrame, raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Days each valid request will process: missing keeps days absent from raw, rebuild keeps present ones."""
    days = planned_days(backfill_window(requests))
    raw_days = raw.select(F.col("batch_day").alias("day")).where(F.col("day").isNotNull()).distinct()
    daily_days = daily.select("day").where(F.col("day").isNotNull()).distinct()
    flagged = (
        days.join(raw_days.withColumn("in_raw", F.lit(True)), "day", "left")
        .join(daily_days.withColumn("in_daily", F.lit(True)), "day", "left")
        .select(
            "request_id", "day", "mode",
            F.coalesce("in_raw", F.lit(False)).alias("in_raw"),
            F.coalesce("in_daily", F.lit(False)).alias("in_daily"),
        )
    )
    keep = (
        (F.col("mode") == "force")
        | ((F.col("mode") == "missing") & ~F.col("in_raw"))
        | ((F.col("mode") == "rebuild") & F.col("in_raw"))
    )
    return flagged.where(keep)


def fetched_rows(payloads: DataFrame, locations: DataFrame, days: DataFrame) -> DataFrame:
    """Raw rows a backfill lands for the given days: one chosen payload per location and day.

    The chosen payload is the valid one requested last (ties: greatest id).
    Rows are stamped 00:00 at UTC+8 of their day, the mark of a backfilled batch.  The days,
    bounded by the calendar, go to the payloads, so that no task gets all payloads of a day.
    """
    listed = F.broadcast(days.select(F.col("day").alias("batch_day")).distinct())
    wanted = payloads.join(listed, "batch_day", "left_semi")
    chosen = P.chosen_payloads(wanted, locations)
    rows = P.explode_payloads(chosen, locations).withColumn("ingested_at", W.local_midnight("batch_day"))
    return P.as_raw_rows(rows)


def request_days(requests: DataFrame, raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Plan rows of all valid requests (request_id, day, mode, in_raw, in_daily)."""
    return backfill_plan(requests, raw, daily)


def backfill_summary(requests: DataFrame, payloads: DataFrame, locations: DataFrame, raw: DataFrame,
                     daily: DataFrame) -> DataFrame:
    """Per valid request and planned day: OK, WARN (a check failed) or SKIPPED (no usable payload).

    Rebuild days are checked on the day's stored raw rows; missing and force
    days on the rows their chosen payloads yield, each day taken as one batch.
    All requests and days are checked in one job, keyed by (request_id, day).
    """
    plan = backfill_plan(requests, raw, daily).select("request_id", "day", "mode")
    keys = ["request_id", "day"]
    rebuild = plan.where(F.col("mode") == "rebuild")
    stored = rebuild.join(raw.withColumnRenamed("batch_day", "day"), "day").withColumn("batch_day", F.col("day"))
    fetch_plan = plan.where(F.col("mode") != "rebuild")
    fetch_days = fetch_plan.select("day").distinct()
    landed = fetched_rows(payloads, locations, fetch_days).withColumnRenamed("batch_day", "day")
    fetched = fetch_plan.join(landed, "day").withColumn("batch_day", F.col("day"))
    rows = stored.drop("mode").unionByName(fetched.drop("mode"))
    wide = quality.check_results(rows, locations, keys, batches=plan.select(*keys))
    verdict = wide.select(
        *keys,
        F.col("rows_checked"),
        (
            (F.col("row_count_issues") == 0) & (F.col("null_check_issues") == 0)
            & (F.col("temperature_range_issues") == 0) & (F.col("city_completeness_issues") == 0)
            & (F.col("duplicate_check_issues") == 0)
        ).alias("_healthy"),
    )
    out = plan.join(verdict, keys, "left")
    skipped = (F.col("mode") != "rebuild") & (F.coalesce(F.col("rows_checked"), F.lit(0)) == 0)
    status = F.when(skipped, "SKIPPED").when(F.col("_healthy"), "OK").otherwise("WARN")
    note = (
        F.when(skipped, "API returned no data")
        .when(F.col("_healthy"), "All checks passed")
        .otherwise("Some checks failed")
    )
    return out.select("request_id", "day", status.alias("status"), note.alias("note"))
