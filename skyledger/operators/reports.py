"""Reporting views over the daily layer: trends, comparisons, headline figures and rankings.

All of them start from the *latest daily rows*: per city and day, the rows
carrying the greatest ``loaded_at`` (a day reloaded by a backfill supersedes the
earlier load).  That choice is one window over (city, day), so the daily layer
is shuffled once per report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import weather as W


def latest_daily_rows(daily: DataFrame) -> DataFrame:
    """Daily rows with a non-null day whose loaded_at is the greatest for their city and day (ties kept)."""
    w = Window.partitionBy("city", "day")
    return (
        daily.where(F.col("day").isNotNull())
        .withColumn("_newest", F.max("loaded_at").over(w))
        .where(F.col("loaded_at") == F.col("_newest"))
        .drop("_newest")
    )


def daily_series(daily: DataFrame, columns: list[str]) -> DataFrame:
    """One row per city and day: the latest load's values, averaged when several rows tie."""
    latest = latest_daily_rows(daily)
    return latest.groupBy("city", "day").agg(*[F.avg(c).alias(c) for c in columns])


def temperature_trend(daily: DataFrame) -> DataFrame:
    """Daily mean, minimum and maximum temperature per city, ordered by city then day."""
    return latest_daily_rows(daily).select(
        "city", "day", "avg_temperature", "min_temperature", "max_temperature"
    ).orderBy("city", "day")


def precipitation_comparison(daily: DataFrame, cities: list[str]) -> DataFrame:
    """Daily total precipitation for the selected cities: one row per day any of them has, per city."""
    latest = latest_daily_rows(daily).where(F.col("city").isin(list(dict.fromkeys(cities))))
    per_city_day = latest.groupBy("day", "city").agg(F.sum("total_precipitation").alias("total_precipitation"))
    chosen = F.array(*[F.lit(c) for c in dict.fromkeys(cities)])
    grid = per_city_day.select("day").distinct().select("day", F.explode(chosen).alias("city"))
    return grid.join(per_city_day, ["day", "city"], "left").select("day", "city", "total_precipitation")


def _select(latest: DataFrame, cities: list[str] | None, first_day: dt.date | None, last_day: dt.date | None):
    if cities is not None:
        latest = latest.where(F.col("city").isin(list(cities)))
    if first_day is not None:
        latest = latest.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        latest = latest.where(F.col("day") <= F.lit(last_day))
    return latest


def headline_metrics(daily: DataFrame, cities: list[str] | None = None, first_day: dt.date | None = None,
                     last_day: dt.date | None = None) -> DataFrame:
    """Peak and lowest temperature and highest UV index over the selection; always one row."""
    latest = _select(latest_daily_rows(daily), cities, first_day, last_day)
    return latest.agg(
        F.max("max_temperature").alias("peak_temperature"),
        F.min("min_temperature").alias("lowest_temperature"),
        F.max("max_uv_index").alias("max_uv_index"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("day").alias("days"),
    )


def city_slice(daily: DataFrame, cities: list[str], first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Latest daily rows of the chosen cities within a day range, columns unchanged."""
    return _select(latest_daily_rows(daily), cities, first_day, last_day)


def monthly_city_summary(daily: DataFrame) -> DataFrame:
    """Per city and calendar month: days, temperature extremes and mean, precipitation, extreme and data hours."""
    latest = latest_daily_rows(daily)
    return latest.groupBy("city", W.month_start("day").alias("month")).agg(
        F.count("*").alias("days"),
        F.avg("avg_temperature").alias("mean_avg_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("total_precipitation").alias("total_precipitation"),
        F.coalesce(F.sum("extreme_weather_hours"), F.lit(0)).cast("long").alias("extreme_weather_hours"),
        F.coalesce(F.sum("hours_of_data"), F.lit(0)).cast("long").alias("hours_of_data"),
    )


def hottest_city_per_day(daily: DataFrame) -> DataFrame:
    """Per day, the cities whose maximum temperature equals the day's highest; ties all kept."""
    latest = latest_daily_rows(daily).where(F.col("max_temperature").isNotNull()).select("day", "city", "max_temperature")
    # A grouped maximum joined back: no task has to hold all stations of a day.
    top = latest.groupBy(F.col("day").alias("_day")).agg(F.max("max_temperature").alias("_top"))
    return latest.join(top, F.col("day").eqNullSafe(F.col("_day")) & (F.col("max_temperature") == F.col("_top")), "left_semi")


def top_wettest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k city-days with the most precipitation, ranked 1..k (ties broken by city, then day).

    A global top-k: each partition keeps its own k best before one small merge,
    so nothing larger than k rows per partition moves.
    """
    latest = latest_daily_rows(daily)
    order = [F.col("total_precipitation").desc_nulls_last(), F.col("city").asc(), F.col("day").asc()]
    top = latest.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city", "day", "total_precipitation",
    )


def latitude_band_daily(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Per 10-degree latitude band and day: stations, mean of daily means and highest maximum."""
    latest = latest_daily_rows(daily)
    stations = locations.where(F.col("latitude").isNotNull() & F.col("name").isNotNull()).select(
        F.col("name").alias("city"), (F.floor(F.col("latitude") / 10) * 10).cast("int").alias("band")
    )
    joined = latest.join(stations, "city")
    return joined.groupBy("band", "day").agg(
        F.count("*").alias("stations"),
        F.avg("avg_temperature").alias("mean_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def rolling_7day_temperature(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of daily mean temperature per city (days d-6..d)."""
    series = daily_series(daily, ["avg_temperature"]).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("city").orderBy("_d").rangeBetween(-6, 0)
    return series.select(
        "city", "day", "avg_temperature",
        F.avg("avg_temperature").over(w).alias("rolling_avg"),
        F.count("*").over(w).alias("days_in_window"),
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Change of daily mean temperature and total precipitation from the previous calendar day."""
    series = daily_series(daily, ["avg_temperature", "total_precipitation"]).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("city").orderBy("_d").rangeBetween(-1, -1)
    prev_t = F.first("avg_temperature").over(w)
    prev_p = F.first("total_precipitation").over(w)
    return series.select(
        "city", "day",
        (F.col("avg_temperature") - prev_t).alias("temperature_change"),
        (F.col("total_precipitation") - prev_p).alias("precipitation_change"),
    )


def _runs(flagged: DataFrame):
    """Label maximal runs of consecutive calendar days per city (gaps and islands).

    Day number minus rank is constant exactly within a run.  The window holds
    one city's flagged days, bounded by the calendar, not by raw volume.
    """
    d = F.unix_date("day")
    w = Window.partitionBy("city").orderBy("day")
    return flagged.withColumn("_run", d - F.row_number().over(w)), F.col("_run")


def heat_wave_spells(daily: DataFrame, threshold: float = 32.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with maximum temperature >= ``threshold``."""
    series = daily_series(daily, ["max_temperature"])
    hot = series.where(F.col("max_temperature") >= threshold)
    keyed, run = _runs(hot)
    return (
        keyed.groupBy("city", run)
        .agg(
            F.min("day").alias("start_day"), F.max("day").alias("end_day"),
            F.count("*").alias("days"), F.max("max_temperature").alias("peak_temperature"),
        )
        .where(F.col("days") >= min_days)
        .select("city", "start_day", "end_day", "days", "peak_temperature")
    )


def dry_spells(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with zero total precipitation."""
    series = daily_series(daily, ["total_precipitation"])
    dry = series.where(F.col("total_precipitation") == 0)
    keyed, run = _runs(dry)
    return (
        keyed.groupBy("city", run)
        .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
        .select("city", "start_day", "end_day", "days")
    )


def temperature_trend_slope(daily: DataFrame, origin: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Least-squares warming or cooling trend of daily mean temperature per city (degrees per day)."""
    series = daily_series(daily, ["avg_temperature"]).where(F.col("avg_temperature").isNotNull())
    t = F.datediff("day", F.lit(origin)).cast("double")
    series = series.withColumn("_t", t)
    y = F.col("avg_temperature")
    fit = series.groupBy("city").agg(
        F.count("*").alias("n"),
        F.regr_slope(y, "_t").alias("slope"),
        F.regr_intercept(y, "_t").alias("intercept"),
        F.regr_r2(y, "_t").alias("_r2"),
        F.var_pop(y).alias("_var_y"),
    )
    return fit.where(F.col("n") >= 2).select(
        "city", "n", "slope", "intercept",
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"),
    )


_RECONCILE_DOUBLES = [
    "avg_temperature", "min_temperature", "max_temperature", "avg_apparent_temperature", "avg_humidity",
    "total_precipitation", "max_precipitation", "avg_wind_speed", "max_wind_gusts", "avg_cloud_cover",
    "max_uv_index", "avg_visibility",
]
_RECONCILE_EXACT = [
    "dominant_heat_category", "dominant_rain_category", "dominant_wind_category",
    "extreme_weather_hours", "feels_hotter_hours", "hours_of_data",
]


def silver_gold_reconcile(cleaned: DataFrame, daily: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Stored daily rows against a fresh rollup of the cleaned layer: per city and day, match or what differs.

    Doubles differ when absent on one side or further apart than ``tolerance``;
    classes and counts differ when not equal.  When several stored rows share
    the latest load, the one agreeing with the fresh rollup wins.
    """
    from skyledger.operators.rollup import daily_rollup

    fresh = daily_rollup(cleaned, loaded_at=F.lit(None).cast("timestamp")).select(
        "city", "day", *[F.col(c).alias(f"f_{c}") for c in _RECONCILE_DOUBLES + _RECONCILE_EXACT],
        F.lit(True).alias("_fresh"),
    )
    stored = latest_daily_rows(daily).select(
        "city", "day", *[F.col(c).alias(f"s_{c}") for c in _RECONCILE_DOUBLES + _RECONCILE_EXACT],
        F.lit(True).alias("_stored"),
    )
    pairs = stored.join(fresh, ["city", "day"], "full")
    checks = []
    for c in _RECONCILE_DOUBLES:
        s, f = F.col(f"s_{c}"), F.col(f"f_{c}")
        differs = F.when(s.isNull() & f.isNull(), False).when(s.isNull() | f.isNull(), True).otherwise(
            F.abs(s - f) > tolerance
        )
        checks.append(F.when(differs, F.lit(c)))
    for c in _RECONCILE_EXACT:
        checks.append(F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)))
    diff = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    scored = pairs.select("city", "day", "_stored", "_fresh", diff.alias("_diff"))
    best = scored.groupBy("city", "day").agg(
        F.min(F.struct(F.size("_diff").alias("n"), F.col("_diff").alias("d"),
                       F.col("_stored").alias("s"), F.col("_fresh").alias("f"))).alias("_b")
    )
    stored_here = F.coalesce(F.col("_b.s"), F.lit(False))
    fresh_here = F.coalesce(F.col("_b.f"), F.lit(False))
    status = (
        F.when(~fresh_here, "only_daily")
        .when(~stored_here, "only_cleaned")
        .when(F.col("_b.n") == 0, "match")
        .otherwise("mismatch")
    )
    differing = F.when(status == "mismatch", F.col("_b.d")).otherwise(F.array().cast("array<string>"))
    return best.select("city", "day", status.alias("status"), differing.alias("differing"))
