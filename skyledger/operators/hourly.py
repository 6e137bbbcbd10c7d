"""Analytics over cleaned hourly rows: profiles, episodes, gap filling, distributions and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import config
from skyledger.functions import weather as W


def _keyed(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("city").isNotNull() & F.col("date").isNotNull())


def extreme_weather_episodes(cleaned: DataFrame) -> DataFrame:
    """Runs of consecutive extreme-weather hours per city, with start, end, length and worst code.

    Rows are first reduced to distinct (city, hour) with an "any extreme" flag,
    so the per-city window orders distinct hours, never raw repeats.
    """
    hours = _keyed(cleaned).groupBy("city", "date").agg(
        F.bool_or("is_extreme_weather").alias("_extreme"),
        F.max(F.when(F.col("is_extreme_weather"), F.col("weather_code"))).alias("_code"),
    ).where(F.col("_extreme"))
    w = Window.partitionBy("city").orderBy("date")
    keyed = hours.withColumn("_run", F.unix_seconds("date") - F.row_number().over(w) * 3600)
    return keyed.groupBy("city", "_run").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count("*").alias("hours"),
        F.max("_code").alias("max_code"),
    ).select("city", "start", "end", "hours", "max_code")


def diurnal_profile(cleaned: DataFrame) -> DataFrame:
    """Mean temperature and humidity per city by local (UTC+8) hour of day."""
    return _keyed(cleaned).groupBy("city", W.offset_hour("date").alias("hour")).agg(
        F.count("*").alias("rows"),
        F.avg(W.clean("temperature_2m")).alias("mean_temperature"),
        F.avg(W.clean("relative_humidity_2m")).alias("mean_humidity"),
    )


def wind_rose(cleaned: DataFrame) -> DataFrame:
    """Hours per city, compass sector and wind class."""
    rows = cleaned.where(F.col("city").isNotNull() & W.clean("wind_direction_10m").isNotNull())
    return rows.groupBy("city", W.degree_sector("wind_direction_10m").alias("sector"), "wind_category").agg(
        F.count("*").alias("hours")
    )


def category_hours_monthly(cleaned: DataFrame) -> DataFrame:
    """Hours per heat, rain and wind class for each city and reporting month."""
    rows = _keyed(cleaned).select(
        "city",
        W.month_start(W.report_day("date")).alias("month"),
        F.inline(
            F.array(
                F.struct(F.lit("heat").alias("kind"), F.col("heat_category").alias("label")),
                F.struct(F.lit("rain").alias("kind"), F.col("rain_category").alias("label")),
                F.struct(F.lit("wind").alias("kind"), F.col("wind_category").alias("label")),
            )
        ),
    )
    return rows.groupBy("city", "month", "kind", "label").agg(F.count("*").alias("hours"))


def extreme_hours_cube(cleaned: DataFrame) -> DataFrame:
    """Extreme-weather hours by city and month with per-city, per-month and grand totals."""
    rows = _keyed(cleaned).withColumn("month", W.month_start(W.report_day("date")))
    cube = rows.cube("city", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count_if(F.col("is_extreme_weather")).alias("extreme_hours"),
        F.count("*").alias("hours"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 3, 0).otherwise(1)
    return cube.select("city", "month", level.cast("int").alias("level"), "extreme_hours", "hours")


def temperature_median_monthly(cleaned: DataFrame) -> DataFrame:
    """Exact quartiles of hourly temperature per city and reporting month (linear interpolation).

    ``percentile`` keeps a value-to-count map per group, so its memory follows
    the number of distinct readings (hundredths of a degree), not the rows.
    """
    t = W.clean("temperature_2m")
    rows = _keyed(cleaned).where(t.isNotNull()).withColumn("_t", t)
    q = F.percentile("_t", [0.25, 0.5, 0.75])
    out = rows.groupBy("city", W.month_start(W.report_day("date")).alias("month")).agg(
        F.count("*").alias("n"), q.alias("_q")
    )
    return out.select("city", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def temperature_percentiles_approx(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles across all stations per reporting day.

    A mergeable quantile sketch per day (relative rank error 1/accuracy), so a
    busy day costs a bounded sketch, not a sort.
    """
    t = W.clean("temperature_2m")
    rows = cleaned.where(F.col("day").isNotNull() & t.isNotNull()).withColumn("_t", t)
    out = rows.groupBy("day").agg(
        F.count("*").alias("n"), F.percentile_approx("_t", [0.05, 0.5, 0.95], accuracy).alias("_q")
    )
    return out.select("day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def distinct_stations_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per reporting day (HyperLogLog++), exact row counts."""
    rows = raw.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy(W.report_day("date").alias("day")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("city", rsd).alias("stations")
    )


def hourly_gap_fill(cleaned: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Hourly temperature per city with short gaps filled by straight-line interpolation.

    Per city, every whole UTC hour from its first to its last observed hour is
    produced; an hour without a reading is interpolated from the nearest
    observed hours on either side when they are at most ``max_gap_hours`` apart.
    The per-city window spans hours of the calendar, not raw rows.
    """
    rows = _keyed(cleaned)
    observed = rows.groupBy("city", "date").agg(F.avg(W.clean("temperature_2m")).alias("_obs"))
    bounds = rows.groupBy("city").agg(
        F.date_trunc("hour", F.min("date")).alias("_lo"), F.date_trunc("hour", F.max("date")).alias("_hi")
    )
    axis = bounds.select(
        "city", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("date")
    )
    series = axis.join(observed, ["city", "date"], "left").withColumn("_h", F.unix_seconds("date") / 3600.0)
    have = F.when(F.col("_obs").isNotNull(), F.col("_h"))
    # Running frames only: the nearest later observation is the running "last"
    # of the reversed order, so both passes stay linear per city.
    w_prev = Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy("city").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    s = series.select(
        "city", "date", "_obs", "_h",
        F.last(have, ignorenulls=True).over(w_prev).alias("_ph"),
        F.last("_obs", ignorenulls=True).over(w_prev).alias("_pv"),
    ).select(
        "*",
        F.last(have, ignorenulls=True).over(w_next).alias("_nh"),
        F.last("_obs", ignorenulls=True).over(w_next).alias("_nv"),
    )
    can_fill = F.col("_obs").isNull() & (F.col("_nh") - F.col("_ph") <= max_gap_hours)
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_h") - F.col("_ph")) / (F.col("_nh") - F.col("_ph"))
    return s.select(
        "city", "date",
        F.when(F.col("_obs").isNotNull(), F.col("_obs")).when(can_fill, interp).alias("temperature"),
        F.coalesce(can_fill, F.lit(False)).alias("filled"),
    )


def _hourly_readings(cleaned: DataFrame) -> DataFrame:
    t = W.clean("temperature_2m")
    return _keyed(cleaned).where(t.isNotNull()).select(
        "city", "date", t.alias("temperature"), W.offset_hour("date").alias("hour")
    )


def fit_anomaly_model(cleaned: DataFrame) -> DataFrame:
    """Per station and local hour of day: reading count, mean and sample standard deviation.

    Readings no thermometer outdoors gives, such as sentinels, are left out of the fit but still scored.
    """
    plausible = F.col("temperature").between(config.TEMPERATURE_MIN, config.TEMPERATURE_MAX)
    return _hourly_readings(cleaned).where(plausible).groupBy("city", "hour").agg(
        F.count("*").alias("samples"),
        F.avg("temperature").alias("expected"),
        F.stddev_samp("temperature").alias("spread"),
    )


def score_readings(cleaned: DataFrame, model: DataFrame, locations: DataFrame, min_samples: int = 10,
                   threshold: float = 3.0) -> DataFrame:
    """Score each cleaned reading against a fitted model: z-score and anomaly flag.

    Cells with fewer than ``min_samples`` readings or no spread are not scored.
    The model has at most 24 rows per station and is joined on its key; the
    optimizer may broadcast it when its measured size is small.
    """
    stations = locations.where(F.col("name").isNotNull()).select("location_id", F.col("name").alias("city"))
    scored = _hourly_readings(cleaned).join(model, ["city", "hour"], "left").join(stations, "city", "left")
    usable = (F.col("samples") >= min_samples) & (F.col("spread") > 0)
    z = F.when(usable, (F.col("temperature") - F.col("expected")) / F.col("spread"))
    return scored.select(
        "location_id", "city", "date", "hour", "temperature", "expected", "spread", "samples",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def temperature_anomaly_model(cleaned: DataFrame, locations: DataFrame, min_samples: int = 10,
                              threshold: float = 3.0) -> DataFrame:
    """Learn each station's expected temperature per local hour of day and score every reading against it.

    The model is a per (station, hour-of-day) mean and standard deviation learned
    from all cleaned readings; a reading is flagged when it lies more than
    ``threshold`` deviations from its cell's mean.
    """
    return score_readings(cleaned, fit_anomaly_model(cleaned), locations, min_samples, threshold)
