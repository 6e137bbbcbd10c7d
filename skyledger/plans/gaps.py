"""Filling single stations' missing days, such as those of a station added to the catalog later on.

A backfill lands whole days that the raw layer lacks.  Here the day is there, but not every
station: only the absent ones are added, and everything stored stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import weather as W
from skyledger.operators.enrich import silver_enrich
from skyledger.plans.incremental import rollup_days, run_label, run_recorded, transform_batches
from skyledger.plans.lake import Lake, stable
from skyledger.plans.repair import log_checks
from skyledger.sources import payloads as P
from skyledger.sources.calls import RETRIES, CallTransport, land_calls


def station_gaps(locations: DataFrame, raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """Fetchable stations and listed days without any raw row: (location_id, city, batch_day)."""
    listed = F.array(*map(F.lit, days)).cast("array<date>")
    wanted = locations.where("latitude is not null and longitude is not null").select("location_id", F.col("name").alias("city"), F.explode(listed).alias("batch_day"))
    return wanted.join(raw.select("city", "batch_day").distinct(), ["city", "batch_day"], "left_anti").select("location_id", "city", "batch_day")


def _add_rows(lake: Lake, name: str, new: DataFrame, own: list[str]) -> None:
    """Add rows to a layer; rows that match them on ``own`` are from an earlier attempt and replaced."""
    parts = schemas.PARTITIONS[name]
    old = lake.rows_of_days(name, "batch_day", new).join(new.select(*parts).distinct(), parts, "left_semi")
    kept = old.join(new.select(*own).distinct(), own, "left_anti")
    lake.replace_partitions(name, stable(kept.select(*new.columns).unionByName(new)))


def fill_station_gaps(lake: Lake, calls: DataFrame, transport: CallTransport, run_ts: dt.datetime, retries: int = RETRIES) -> DataFrame:
    """Fetch the station-days that the raw layer lacks and carry them through to the daily summaries.

    ``calls`` are the calls that may be made (see ``land_calls``); only those that cover a gap are.  Of
    a station's valid answers for a day, the one requested last counts.  Raw batches not yet cleaned are
    cleaned first.  Every reporting day that gained rows is recomputed for all stations, and each filled
    day is checked.  Gaps without a valid answer are listed in the table ``station_gaps``.  A run that
    stopped is finished from its recorded rows; a rerun adds nothing.  Returns the recomputed daily rows.
    """

    def select() -> DataFrame:
        transform_batches(lake, run_ts)
        days = sorted(r[0] for r in calls.select("batch_day").distinct().collect() if r[0] is not None)
        gaps = stable(station_gaps(lake.read("locations"), lake.read("weather_raw"), days))
        asked = calls.select("call_id", "batch_day", F.explode("stations").alias("location_id")).join(gaps, ["location_id", "batch_day"], "left_semi")
        land_calls(lake, calls.join(asked.select("call_id").distinct(), "call_id", "left_semi"), transport, run_ts, retries, ingest=False)
        answers = lake.rows_of_days("payloads", "batch_day", gaps).join(gaps, ["location_id", "batch_day"], "left_semi")
        chosen = stable(P.chosen_payloads(answers, lake.read("locations")))
        left = gaps.join(chosen, ["location_id", "batch_day"], "left_anti").withColumn("reported_at", W.ts_literal(run_ts))
        keys = ["location_id", "batch_day", "reported_at"]
        lake.append("station_gaps", stable(left.join(lake.read("station_gaps").select(*keys), keys, "left_anti")))
        rows = P.as_raw_rows(P.explode_payloads(chosen, lake.read("locations")).withColumn("ingested_at", W.local_midnight("batch_day")))
        return rows.withColumn("transformed_at", W.ts_literal(run_ts))

    def apply(rows: DataFrame) -> None:
        # Cleaned rows come first: once a raw batch is there, it counts as cleaned.
        cleaned = silver_enrich(rows, transformed_at=F.col("transformed_at"))
        _add_rows(lake, "weather_cleaned", cleaned, ["city", "batch_day", "ingested_at", "transformed_at"])
        _add_rows(lake, "weather_raw", rows.drop("transformed_at"), ["city", "batch_day"])
        lake.replace_partitions("weather_daily", rollup_days(lake, cleaned, W.ts_literal(run_ts)))
        log_checks(lake, lake.rows_of_days("weather_raw", "batch_day", rows), run_ts)

    rows = run_recorded(lake, "station_gaps", run_label(run_ts), select, apply)
    return lake.rows_of("weather_daily", rows.select(W.offset_day("date").alias("day")).distinct(), "day")
