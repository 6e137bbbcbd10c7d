"""The daily rollup: one summary per station and reporting day with 18 measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.functions import weather as W

_MEANS = {
    "avg_temperature": "temperature_2m",
    "avg_apparent_temperature": "apparent_temperature",
    "avg_humidity": "relative_humidity_2m",
    "avg_wind_speed": "wind_speed_10m",
    "avg_cloud_cover": "cloud_cover",
    "avg_visibility": "visibility",
}
_MINS = {"min_temperature": "temperature_2m"}
_MAXES = {
    "max_temperature": "temperature_2m",
    "max_precipitation": "precipitation",
    "max_wind_gusts": "wind_gusts_10m",
    "max_uv_index": "uv_index",
}
_CATEGORIES = {
    "dominant_heat_category": ("heat_category", config.HEAT_LABELS),
    "dominant_rain_category": ("rain_category", config.RAIN_LABELS),
    "dominant_wind_category": ("wind_category", config.WIND_LABELS),
}


def _label_tag(out: str, label: str) -> str:
    return f"_{out}_{label}".replace(" ", "_")


def rollup_partials(df: DataFrame, keys: list, *more: Column) -> DataFrame:
    """Mergeable per-group partial measures, one hash aggregate with map-side combine.

    Means are kept as exact sums of whole hundredths plus counts so they can be
    rounded once at the end; every dominant-label candidate keeps its row count
    and the epoch microsecond of its first hour.  ``more`` aggregates are added as they are.
    """
    aggs: list[Column] = []
    for out, src in _MEANS.items():
        h = W.hundredths_count(src)
        aggs += [F.sum(h).alias(f"_{out}_sum"), F.count(h).alias(f"_{out}_n")]
    for out, src in _MINS.items():
        aggs.append(F.min(W.clean(src)).alias(out))
    for out, src in _MAXES.items():
        aggs.append(F.max(W.clean(src)).alias(out))
    aggs.append(F.sum(W.hundredths_count("precipitation")).alias("_total_precipitation_sum"))
    micros = F.unix_micros("date")
    for out, (src, labels) in _CATEGORIES.items():
        for label in labels:
            hit = F.col(src) == F.lit(label)
            tag = _label_tag(out, label)
            aggs += [F.count_if(hit).alias(f"{tag}_n"), F.min(F.when(hit, micros)).alias(f"{tag}_first")]
    aggs += [
        F.count_if(F.col("is_extreme_weather")).alias("extreme_weather_hours"),
        F.count_if(F.col("feels_hotter")).alias("feels_hotter_hours"),
        F.count("date").alias("hours_of_data"),
    ]
    return df.groupBy(*keys).agg(*aggs, *more)


def finish_rollup(partials: DataFrame, loaded_at: Column, *more: str) -> DataFrame:
    """Turn partial measures into the 18 published measures plus ``loaded_at``."""
    cols = {}
    for out in _MEANS:
        # The mean as a double is what gets rounded, so 9.995, which lies below the tie, gives 9.99.
        mean = F.try_divide(F.col(f"_{out}_sum"), F.col(f"_{out}_n") * 100)
        cols[out] = F.rint(mean * 100) / 100
    cols["total_precipitation"] = F.coalesce(F.col("_total_precipitation_sum"), F.lit(0)) / 100
    for out, (_, labels) in _CATEGORIES.items():
        candidates = []
        for label in labels:
            tag = _label_tag(out, label)
            # Highest count, then earliest first hour, then greatest label.
            candidates.append(
                F.struct(
                    F.col(f"{tag}_n").alias("n"),
                    (-F.col(f"{tag}_first")).alias("first"),
                    F.lit(label).alias("label"),
                )
            )
        best = F.greatest(*candidates)
        cols[out] = F.when(best.getField("n") > 0, best.getField("label"))
    cols["loaded_at"] = loaded_at
    return partials.withColumns(cols).select(*schemas.column_names(schemas.WEATHER_DAILY), *more)


def daily_rollup(cleaned: DataFrame, run_ts: dt.datetime | None = None, loaded_at: Column | None = None,
                 offset_hours: float = config.REPORT_OFFSET_HOURS) -> DataFrame:
    """Summarise cleaned hourly rows into one row per city and reporting day.

    Rows with a null city or date are dropped; repeated rows count again.  The
    reporting day is recomputed from ``date`` at ``offset_hours`` from UTC (UTC+8
    by default).  One shuffle on (city, day), with partial aggregation before it.
    """
    stamp = loaded_at if loaded_at is not None else W.ts_literal(run_ts)
    rows = cleaned.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    rows = rows.withColumn("day", W.offset_day("date", offset_hours))
    return finish_rollup(rollup_partials(rows, ["city", "day"]), stamp)


def daily_rollup_in_zone(cleaned: DataFrame, run_ts: dt.datetime, zone: str = "America/New_York") -> DataFrame:
    """Summarise cleaned rows per city and calendar day of a named time zone, clock changes included.

    Each hour counts for the date that clocks in ``zone`` show at that instant.  Two columns follow the
    daily ones: ``hours_in_day``, the length of the day there, and ``missing_hours``, how many of its
    hours, counted from its start, no row falls in.  Relies on a session clock set to UTC.
    """
    rows = cleaned.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    start = lambda day: F.unix_micros(F.to_utc_timestamp(day.cast("timestamp"), zone))
    rows = rows.withColumn("day", F.from_utc_timestamp("date", zone).cast("date"))
    hour = F.floor((F.unix_micros("date") - start(F.col("day"))) / F.lit(3_600_000_000)).cast("int")
    seen = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), hour)).alias("seen")
    length = (start(F.date_add("day", 1)) - start(F.col("day"))) / F.lit(3_600_000_000)
    partials = rollup_partials(rows, ["city", "day"], seen).withColumn("hours_in_day", length)
    partials = partials.withColumn("missing_hours", (F.ceil("hours_in_day") - F.bit_count("seen")).cast("long"))
    return finish_rollup(partials, W.ts_literal(run_ts), "hours_in_day", "missing_hours")
