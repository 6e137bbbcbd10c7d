"""Working off the backfill requests that have been submitted, in the order of their submission.

Each request acts on the layers that its predecessors left.  What that means for a day depends only on
the requests that cover it, so the outcome of every request and day is worked out first, in one plan
over the whole queue, and recorded.  The layers are then brought to their final state in one set of
jobs, however many requests there are or overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.enrich import silver_enrich
from skyledger.plans.backfill import backfill_window, fetched_rows, planned_days
from skyledger.plans.incremental import rewrite_cleaned, run_label, run_recorded
from skyledger.plans.lake import Lake, stable
from skyledger.plans.repair import log_checks, recompute_daily, replace_cleaned_days


def queue_outcomes(requests: DataFrame, stored: DataFrame, landed: DataFrame) -> DataFrame:
    """What each valid request does on each day of its window, and the raw rows of that day afterwards.

    ``stored`` holds the raw rows before the first request, ``landed`` those that a fetch yields.
    ``fetched``: loaded from payloads; ``rebuilt``: made anew from stored raw rows; ``present``: nothing
    missing; ``no_data``: nothing to load or rebuild from.
    """
    count = lambda rows, name: rows.groupBy(F.col("batch_day").alias("day")).agg(F.count("*").alias(name))
    days = (
        planned_days(backfill_window(requests))
        .join(requests.select("request_id", "requested_at"), "request_id")
        .join(count(stored, "stored_rows"), "day", "left")
        .join(count(landed, "landed_rows"), "day", "left")
    )
    in_order = Window.partitionBy("day").orderBy("requested_at", "request_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    mode, usable = F.col("mode"), F.col("landed_rows").isNotNull()
    # After any request that may fetch a usable day, the raw layer holds that day.
    filled = F.coalesce(F.max(usable & (mode != "rebuild")).over(before), F.lit(False))
    held = F.col("stored_rows").isNotNull() | filled
    outcome = (
        F.when((mode == "rebuild") & held, "rebuilt")
        .when((mode == "missing") & held, "present")
        .when((mode != "rebuild") & usable, "fetched")
        .otherwise("no_data")
    )
    fetched = F.max(F.col("outcome") == "fetched").over(so_far)
    raw_rows = F.when(fetched, F.col("landed_rows")).otherwise(F.coalesce("stored_rows", F.lit(0).cast("long")))
    return days.withColumn("outcome", outcome).withColumn("raw_rows", raw_rows).select(
        *schemas.column_names(schemas.BACKFILL_OUTCOMES)
    )


def work_off_requests(lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Carry every request not worked off yet through all layers; returns the outcomes of all requests.

    A request is worked off once.  A run that stopped part-way is finished as it was recorded, before
    newer requests are looked at.  Each processed day is checked once, as the run leaves it.
    """

    def select() -> DataFrame:
        done = lake.read("backfill_outcomes").select("request_id").distinct()
        requests = lake.read("backfill_requests").join(done, "request_id", "left_anti")
        days = planned_days(backfill_window(requests)).where(F.col("mode") != "rebuild").select("day").distinct()
        landed = fetched_rows(lake.read("payloads"), lake.read("locations"), days)
        return queue_outcomes(requests, lake.read("weather_raw"), landed)

    def apply(outcomes: DataFrame) -> None:
        fetched, forced = F.col("outcome") == "fetched", F.col("mode") == "force"
        days = stable(
            outcomes.where(F.col("outcome").isin("fetched", "rebuilt")).groupBy("day").agg(
                F.bool_or(fetched).alias("fetched"),
                # Filling a missing day keeps cleaned rows of other deliveries; the other modes replace all.
                F.bool_or(forced | ~fetched).alias("replaced"),
            )
        )
        rows = stable(fetched_rows(lake.read("payloads"), lake.read("locations"), days.where("fetched").select("day")))
        lake.replace_partitions("weather_raw", rows)
        raw = lake.rows_of_days("weather_raw", "batch_day", days.select(F.col("day").alias("batch_day")))
        cleaned = silver_enrich(raw, run_ts)
        replaced = days.where("replaced").select("day")
        batch_days = F.broadcast(replaced.select(F.col("day").alias("batch_day")))
        replace_cleaned_days(lake, replaced, cleaned.join(batch_days, "batch_day", "left_semi"))
        added = cleaned.join(batch_days, "batch_day", "left_anti")
        rewrite_cleaned(lake, added.select("ingested_at", "batch_day").distinct(), added)
        recompute_daily(lake, days.select("day"), run_ts)
        log_checks(lake, raw, run_ts)
        lake.replace_partitions("backfill_outcomes", outcomes)

    run_recorded(lake, "backfill_queue", run_label(run_ts), select, apply)
    return lake.read("backfill_outcomes")
