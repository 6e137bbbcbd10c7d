"""Batch bookkeeping across the raw, cleaned and daily layers.

These plans answer "what does each layer hold, and what is still to do": the
inputs of the incremental and backfill jobs and of operations monitoring.
Day lists are tiny next to the layers, but every plan here is still an
aggregate or a join that runs distributed; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import config
from skyledger.functions import weather as W


def latest_batch(raw: DataFrame) -> DataFrame:
    """Every raw row stamped with the table's greatest ingestion time, repeats kept.

    The maximum is a scalar subquery; on a table partitioned by batch_day the
    filter on ``ingested_at`` still reads every partition, so callers that know
    the day should prune first.
    """
    newest = raw.select(F.max("ingested_at")).scalar()
    return raw.where(F.col("ingested_at") == newest)


def untransformed_batches(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Raw batches whose ingestion time does not occur in the cleaned layer."""
    done = cleaned.select("ingested_at").where(F.col("ingested_at").isNotNull()).distinct()
    return (
        raw.groupBy("ingested_at")
        .agg(F.max("batch_day").alias("batch_day"), F.count("*").alias("rows"))
        .join(done, "ingested_at", "left_anti")
    )


def layer_days(raw: DataFrame, cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct days held by each layer: raw and cleaned batch days, daily reporting days."""
    parts = [
        raw.select(F.lit("raw").alias("layer"), F.col("batch_day").alias("day")),
        cleaned.select(F.lit("cleaned").alias("layer"), F.col("batch_day").alias("day")),
        daily.select(F.lit("daily").alias("layer"), F.col("day")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("day").isNotNull()).distinct()


def default_gate(locations: DataFrame):
    """Rows a reporting day needs before it is aggregated: 16 per listed location."""
    return locations.select(F.count("*") * config.READY_ROWS_PER_LOCATION).scalar()


def ready_days(cleaned: DataFrame, locations: DataFrame, gate=None) -> DataFrame:
    """Per reporting day: cleaned rows, distinct cities and whether the day may be aggregated."""
    gate = default_gate(locations) if gate is None else F.lit(gate)
    return (
        cleaned.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("*").alias("rows"), F.count_distinct("city").alias("cities"))
        .withColumn("ready", F.col("rows") >= gate)
    )


def pending_gold_days(cleaned: DataFrame, daily: DataFrame, locations: DataFrame, gate=None) -> DataFrame:
    """Reporting days absent from the daily layer with at least ``gate`` cleaned rows, ascending."""
    gate = default_gate(locations) if gate is None else F.lit(gate)
    loaded = daily.select("day").where(F.col("day").isNotNull()).distinct()
    counts = cleaned.where(F.col("day").isNotNull()).groupBy("day").agg(F.count("*").alias("rows"))
    return counts.where(F.col("rows") >= gate).join(loaded, "day", "left_anti").orderBy("day")


def layer_lag(raw: DataFrame, cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Per batch day: batches and rows per layer, daily rows, and raw batches not yet cleaned."""
    raw_b = raw.groupBy("batch_day", "ingested_at").agg(F.count("*").alias("n"))
    clean_b = cleaned.groupBy("batch_day", "ingested_at").agg(F.count("*").alias("n"))
    cleaned_stamps = cleaned.select("ingested_at").where(F.col("ingested_at").isNotNull()).distinct()
    raw_side = (
        raw_b.join(cleaned_stamps.withColumn("_seen", F.lit(True)), "ingested_at", "left")
        .groupBy(F.col("batch_day").alias("day"))
        .agg(
            F.count("*").alias("raw_batches"),
            F.sum("n").alias("raw_rows"),
            F.count_if(F.col("_seen").isNull()).alias("untransformed"),
        )
    )
    clean_side = clean_b.groupBy(F.col("batch_day").alias("day")).agg(
        F.count("*").alias("cleaned_batches"), F.sum("n").alias("cleaned_rows")
    )
    daily_side = daily.where(F.col("day").isNotNull()).groupBy("day").agg(F.count("*").alias("daily_rows"))
    joined = raw_side.join(clean_side, "day", "full").join(daily_side, "day", "full")
    zero = F.lit(0).cast("long")
    return joined.where(F.col("day").isNotNull()).select(
        "day",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
          ["raw_batches", "raw_rows", "cleaned_batches", "cleaned_rows", "daily_rows", "untransformed"]],
    )


def ingest_batch_summary(raw: DataFrame) -> DataFrame:
    """Per raw batch: size, stations, hours covered and how it was delivered."""
    per = raw.groupBy("ingested_at").agg(
        F.max("batch_day").alias("batch_day"),
        F.count("*").alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    backfill = F.col("ingested_at") == W.local_midnight("batch_day")
    late = F.col("ingested_at") >= W.day_start(F.date_add("batch_day", config.ARCHIVE_AFTER_DAYS))
    return per.withColumn(
        "delivery", F.when(backfill, "backfill").when(late, "late").otherwise("scheduled")
    )


def stale_stations(locations: DataFrame, raw: DataFrame, days: int = 3) -> DataFrame:
    """Listed stations whose newest raw hour is more than ``days`` days before the newest overall."""
    newest = raw.select(F.max("date")).scalar()
    latest = raw.where(F.col("city").isNotNull() & F.col("date").isNotNull()).groupBy("city").agg(
        F.max("date").alias("latest_date")
    )
    joined = locations.join(latest, locations["name"] == latest["city"], "left")
    behind_s = F.unix_micros(newest) - F.unix_micros("latest_date")
    return joined.where(
        F.col("latest_date").isNull() | (F.col("latest_date") < newest - F.make_interval(days=F.lit(days)))
    ).select(
        "location_id",
        "name",
        "latest_date",
        F.floor(behind_s / F.lit(86_400_000_000)).cast("long").alias("days_behind"),
    )


def station_coverage(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Per listed station: first and last observation day, days with data, full days, gaps and rows."""
    hours = (
        raw.where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .groupBy("city", W.utc_day("date").alias("obs_day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.date_trunc("hour", "date")).alias("hours"),
        )
    )
    per_city = hours.groupBy("city").agg(
        F.min("obs_day").alias("first_day"),
        F.max("obs_day").alias("last_day"),
        F.count("*").alias("days_with_data"),
        F.count_if(F.col("hours") >= config.HOURS_PER_DAY).alias("full_days"),
        F.sum("rows").alias("rows"),
    )
    joined = locations.join(per_city, locations["name"] == per_city["city"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "location_id",
        "name",
        "first_day",
        "last_day",
        F.coalesce("days_with_data", zero).alias("days_with_data"),
        F.coalesce("full_days", zero).alias("full_days"),
        F.coalesce(
            (F.datediff("last_day", "first_day") + 1 - F.col("days_with_data")).cast("long"), zero
        ).alias("gap_days"),
        F.coalesce("rows", zero).alias("rows"),
    )


def hourly_gaps(raw: DataFrame) -> DataFrame:
    """City-days (UTC) with fewer than 24 distinct hours, listing the absent hours."""
    rows = raw.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    per_day = rows.groupBy("city", W.utc_day("date").alias("obs_day")).agg(
        F.collect_set(W.offset_hour("date", 0)).alias("_hours")
    )
    all_hours = F.sequence(F.lit(0), F.lit(config.HOURS_PER_DAY - 1))
    return per_day.select(
        "city",
        "obs_day",
        F.size("_hours").cast("long").alias("hours_present"),
        F.array_sort(F.array_except(all_hours, "_hours")).alias("missing_hours"),
    ).where(F.col("hours_present") < config.HOURS_PER_DAY)


def late_arrivals(raw: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per batch and city: rows delivered more than ``threshold_hours`` after their hour, and the worst lag."""
    lag_h = (F.unix_micros("ingested_at") - F.unix_micros("date")) / F.lit(3_600_000_000)
    late = raw.where(F.col("city").isNotNull() & F.col("date").isNotNull()).withColumn("_lag", lag_h)
    late = late.where(F.col("_lag") > threshold_hours)
    return late.groupBy("ingested_at", "city").agg(
        F.count("*").alias("late_rows"), F.max("_lag").alias("max_lag_hours")
    )


def audit_latest_status(audit: DataFrame) -> DataFrame:
    """Per batch day and check: the most recent result and how many distinct runs logged it."""
    # The check log holds a few rows per batch, so a struct-valued pick is fine here.
    latest = F.max_by(F.struct("status", "issues_found", "details"), "run_at")
    out = audit.groupBy("batch_day", "stage").agg(
        F.max("run_at").alias("run_at"),
        latest.alias("_last"),
        F.count_distinct("run_at").alias("runs"),
    )
    return out.select(
        "batch_day", "stage", "run_at",
        F.col("_last.status").alias("status"),
        F.col("_last.issues_found").alias("issues_found"),
        F.col("_last.details").alias("details"),
        "runs",
    )


def audit_failure_trend(audit: DataFrame) -> DataFrame:
    """Check failures per stage and ISO week (Monday start); exact repeated log rows count once."""
    distinct = audit.distinct()
    week = F.date_sub("batch_day", F.pmod(F.dayofweek("batch_day") + 5, F.lit(7)))
    out = distinct.groupBy("stage", week.alias("week")).agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == "FAIL").alias("failures"),
        F.sum("issues_found").alias("issues"),
    )
    return out.select(
        "stage", "week", "checks", "failures",
        (F.col("failures") / F.col("checks")).alias("failure_rate"),
        "issues",
    )
