"""The scheduled stages: ingest landed payloads, transform new batches, refresh daily summaries, audit.

Each stage is a function of a ``Lake`` and a run time.  A stage selects its
work from what the layers hold (so a stage with nothing to do is a no-op and a
second run adds nothing), records the selection, rewrites the partitions it
touches and marks the run done.  Restarting after a crash finishes the
recorded selection first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather as W
from skyledger.operators import quality
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.layers import default_gate, latest_batch
from skyledger.operators.rollup import daily_rollup
from skyledger.plans.lake import Lake, stable
from skyledger.sources import payloads as P


def run_label(run_ts: dt.datetime, extra: str = "") -> str:
    """A unique run label that sorts by run time."""
    stamp = run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{extra + '-' if extra else ''}{uuid.uuid4().hex[:8]}"


# -- ingest ---------------------------------------------------------------


def _ingest_selection(lake: Lake, day: dt.date | None) -> DataFrame:
    payloads = lake.read("payloads")
    if day is not None:
        payloads = payloads.where(F.col("batch_day") == F.lit(day))
    held = lake.read("weather_raw").select("batch_day").distinct()
    return payloads.select("batch_day").distinct().join(held, "batch_day", "left_anti")


def run_recorded(lake: Lake, job: str, label: str, select, apply, stage=None) -> DataFrame:
    """Finish any interrupted run of ``job``, then select, record and apply new work.

    ``select()`` returns the selection DataFrame; ``apply(selection)`` does the
    writes.  A job whose rows depend on the table it changes gives ``stage(selection)``:
    its rows are stored before anything is written, and ``apply`` gets those instead.
    Returns the union of all selections applied by this call.
    """
    applied = []

    def finish(run: str, selection: DataFrame) -> None:
        # Nothing selected means nothing to write: the layers are left untouched.
        if not selection.isEmpty():
            apply(lake.staged(job, run, lambda: stage(selection)) if stage else selection)
        lake.mark_done(job, run)
        applied.append(selection)

    for old in lake.open_intents(job):
        finish(old, lake.intent(job, old))
    finish(label, lake.record_intent(job, label, select()))
    out = applied[0]
    for extra in applied[1:]:
        out = out.unionByName(extra)
    return out


def ingest_payloads(lake: Lake, run_ts: dt.datetime, day: dt.date | None = None) -> DataFrame:
    """Append raw rows from valid landed payloads for batch days the raw layer lacks.

    Invalid payloads are left out whole and listed, with the reason, in the table
    ``payload_rejects``.  Returns the rows appended by this call (including any
    interrupted run it completes).
    """

    def apply(days: DataFrame) -> None:
        payloads, locations = lake.rows_of("payloads", days, "batch_day"), lake.read("locations")
        lake.replace_partitions("payload_rejects", P.payload_rejects(payloads, locations))
        valid = P.valid_payloads(payloads, locations)
        lake.replace_partitions("weather_raw", P.as_raw_rows(P.explode_payloads(valid, locations)))

    label = run_label(run_ts, str(day) if day else "all")
    days = run_recorded(lake, "ingest", label, lambda: _ingest_selection(lake, day), apply)
    return lake.rows_of("weather_raw", days.select("batch_day").distinct(), "batch_day")


# -- transform ------------------------------------------------------------


def rewrite_cleaned(lake: Lake, batches: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Give every cleaned partition touched by ``new_rows`` its other batches' rows plus ``new_rows``.

    ``batches`` lists the (ingested_at, batch_day) slices being (re)written;
    rows of those slices already in the cleaned layer are replaced.
    """
    new_rows = stable(new_rows)
    # Pairs of days, bounded by the calendar: sent to the cleaned rows instead of gathering those by day.
    touched = F.broadcast(new_rows.select("batch_day", "day").distinct())
    cleaned = lake.read("weather_cleaned")
    keep = (
        cleaned.join(touched, [cleaned["batch_day"].eqNullSafe(touched["batch_day"]),
                               cleaned["day"].eqNullSafe(touched["day"])], "left_semi")
        .join(batches.select("ingested_at", "batch_day"), ["ingested_at", "batch_day"], "left_anti")
    )
    content = stable(keep.unionByName(new_rows))
    lake.replace_partitions("weather_cleaned", content, touched)
    return new_rows


def transform_batches(lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Clean every raw batch (ingested_at) the cleaned layer lacks and add it; returns the added rows."""

    def select() -> DataFrame:
        raw = lake.read("weather_raw")
        done = lake.read("weather_cleaned").select("ingested_at").distinct()
        selection = raw.select("ingested_at", "batch_day").distinct().join(done, "ingested_at", "left_anti")
        return selection.withColumn("transformed_at", W.ts_literal(run_ts))

    def apply(batches: DataFrame) -> None:
        stamps = batches.select("ingested_at", "batch_day", F.col("transformed_at").alias("_stamp"))
        raw_rows = lake.read("weather_raw").join(stamps, ["ingested_at", "batch_day"])
        enriched = silver_enrich(raw_rows, transformed_at=F.col("_stamp"))
        rewrite_cleaned(lake, batches, enriched)

    batches = run_recorded(lake, "transform", run_label(run_ts), select, apply)
    keys = batches.select("ingested_at", "batch_day").distinct()
    return lake.rows_of("weather_cleaned", keys, ["ingested_at", "batch_day"])


# -- daily summaries ------------------------------------------------------


def pending_days(lake: Lake, gate) -> DataFrame:
    loaded = [r[0] for r in lake.read("weather_daily").select("day").distinct().collect() if r[0] is not None]
    open_days = F.col("day").isNotNull() & ~F.col("day").isin(loaded) if loaded else F.col("day").isNotNull()
    counts = lake.read("weather_cleaned").where(open_days).groupBy("day").agg(F.count("*").alias("rows"))
    return counts.where(F.col("rows") >= gate).select("day")


def rollup_days(lake: Lake, days: DataFrame, loaded_at) -> DataFrame:
    """Daily rows of exactly the listed reporting days, from all cleaned rows whose ``date`` falls on them.

    The stored ``day`` of a cleaned row is not relied on: it may be missing or differ from ``date``.
    The list of days is bounded by the calendar, so it is brought to the driver.
    """
    listed = {r[0] for r in days.select("day").distinct().collect() if r[0] is not None}
    return daily_rollup(lake.read("weather_cleaned").where(W.on_report_days("date", listed)), loaded_at=loaded_at)


def gold_refresh(lake: Lake, run_ts: dt.datetime, gate=None) -> DataFrame:
    """Aggregate every ready reporting day the daily layer lacks; days already loaded never change."""

    def select() -> DataFrame:
        g = default_gate(lake.read("locations")) if gate is None else F.lit(gate)
        return pending_days(lake, g).withColumn("loaded_at", W.ts_literal(run_ts))

    def apply(days: DataFrame) -> None:
        stamp = days.select(F.max("loaded_at")).scalar()
        lake.replace_partitions("weather_daily", rollup_days(lake, days, stamp))

    days = run_recorded(lake, "gold", run_label(run_ts), select, apply)
    return lake.rows_of("weather_daily", days.select("day").distinct(), "day")


def gold_upsert_days(lake: Lake, days: list[dt.date], run_ts: dt.datetime) -> DataFrame:
    """Recompute the listed reporting days from cleaned rows and replace them in the daily layer.

    A listed day with no cleaned rows ends with no daily rows.  Idempotent.
    Returns the whole daily layer afterwards.
    """
    listed = lake.spark.createDataFrame([(d,) for d in sorted(set(days))], "day date")
    rows = stable(rollup_days(lake, listed, W.ts_literal(run_ts)))
    lake.replace_partitions("weather_daily", rows, listed)
    return lake.read("weather_daily")


# -- audit ----------------------------------------------------------------


def quality_audit(lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Run the five checks on the latest raw batch and append five rows to the check log.

    The five rows are written by one task as one file, so a run logs all five
    or none.  Returns the rows appended.
    """
    raw = lake.read("weather_raw")
    batch = latest_batch(raw)
    key = raw.select(F.max("ingested_at").alias("ingested_at"))
    report = quality.quality_report(batch, lake.read("locations"), batches=key)
    rows = stable(quality.audit_rows(report, run_ts).coalesce(1))
    lake.append("run_audit", rows)
    return rows


# -- the whole run --------------------------------------------------------


def daily_run(lake: Lake, day: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The scheduled run for ``day``: ingest, transform, refresh daily summaries, then audit.

    Returns the daily rows this run added.  Checks are advisory and run last, so
    a failing check never blocks the data; a second run for the same day only
    adds five more audit rows.
    """
    ingest_payloads(lake, run_ts, day)
    transform_batches(lake, run_ts)
    added = gold_refresh(lake, run_ts)
    quality_audit(lake, run_ts)
    return added
