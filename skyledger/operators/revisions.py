"""Versions of the same station-hour across and within raw batches.

Raw rows are never updated in place: a later batch re-delivers an hour with
revised readings, and a retried landing may repeat rows.  These plans keep the
current version, measure revisions, report repeats and quarantine bad rows.
Every plan first reduces to one row per key (or per distinct row), so a station
polled all day long spreads over many keys instead of one hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.functions import weather as W
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("city").isNotNull() & F.col("date").isNotNull())


def current_observations(raw: DataFrame) -> DataFrame:
    """One current reading per (city, hour): the version from the most recent batch, plus the version count.

    Every reading is taken with ``max_by`` over one decimal order (delivery time,
    then row hash), so all come from the same row and the aggregate is hashed.
    """
    cols = ["batch_day", *config.VARIABLES]
    rows = _keyed(raw).withColumn("_order", W.newest_first_order("ingested_at", *cols))
    return rows.groupBy("city", "date").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.max_by("batch_day", "_order").alias("batch_day"),
        *[F.max_by(W.clean(v), "_order").alias(v) for v in config.VARIABLES],
        F.count("*").alias("versions"),
    )


def newest_delivery(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """One row per key: the newest delivery, whatever order rows come in.

    Of rows with the greatest ``ingested_at``, the one with the greatest batch day counts, then the one
    with the greatest readings, compared one by one; missing ones (NaN too) are the lowest.
    """
    fields = ["ingested_at", "batch_day", *config.VARIABLES]
    row = F.struct(*(W.clean(c).alias(c) if c in config.VARIABLES else F.col(c) for c in fields))
    newest = rows.groupBy(*keys).agg(F.max(row).alias("_newest"), *more)
    return newest.select("*", "_newest.*").drop("_newest")


def daily_summary_as_of(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily weather per city as it was known at an instant: each hour counts once, as last delivered by then.

    A reading that the newest delivery lacks stays missing; older deliveries don't fill it.
    """
    instant = W.ts_literal(as_of)
    known = newest_delivery(_keyed(raw).where(F.col("ingested_at") <= instant), ["city", "date"])
    return daily_rollup(silver_enrich(known, as_of), as_of)


def consolidated_readings(raw: DataFrame) -> DataFrame:
    """One row per station-hour, each variable from the newest delivery that has it.

    A temperature outside the valid range counts as missing.  Of several readings delivered at the same
    time the greatest counts.  ``carried_over`` names the variables that the newest delivery lacks.
    """
    t = F.col("temperature_2m")
    known = {v: W.clean(v) for v in config.VARIABLES}
    known["temperature_2m"] = F.when(t.between(config.TEMPERATURE_MIN, config.TEMPERATURE_MAX), t)
    latest = [
        F.max(F.when(value.isNotNull(), F.struct("ingested_at", value.alias("value")))).alias(f"_{v}")
        for v, value in known.items()
    ]
    merged = _keyed(raw).groupBy("city", "date").agg(
        F.max(F.struct("ingested_at", "batch_day")).alias("_newest"),
        F.size(F.collect_set("ingested_at")).cast("long").alias("deliveries"),
        *latest,
    )
    earlier = [F.when(F.col(f"_{v}.ingested_at") < F.col("_newest.ingested_at"), v) for v in known]
    return merged.select(
        "_newest.ingested_at", "city", "date", *(F.col(f"_{v}.value").alias(v) for v in known),
        "_newest.batch_day", "deliveries", F.array_compact(F.array(*earlier)).alias("carried_over"),
    )


def _per_batch_key(raw: DataFrame) -> DataFrame:
    t = W.clean("temperature_2m")
    return _keyed(raw).groupBy("city", "date", "ingested_at").agg(
        F.sum(t).alias("_tsum"), F.count(t).alias("_tn"), F.min(t).alias("_tmin"), F.max(t).alias("_tmax")
    )


def revision_spread(raw: DataFrame) -> DataFrame:
    """Station-hours delivered by two or more batches: versions, temperature range across them, first and last seen."""
    per = _per_batch_key(raw)
    out = per.groupBy("city", "date").agg(
        F.count("*").alias("versions"),
        F.min("_tmin").alias("min_temperature"),
        F.max("_tmax").alias("max_temperature"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    ).where(F.col("versions") >= 2)
    return out.select(
        "city", "date", "versions", "min_temperature", "max_temperature",
        (F.col("max_temperature") - F.col("min_temperature")).alias("spread"), "first_seen", "last_seen",
    )


def first_vs_final_error(raw: DataFrame) -> DataFrame:
    """Per city and reporting day: how far first-delivered temperatures were from the final revision."""
    t = W.clean("temperature_2m")
    per = (
        _keyed(raw).where(t.isNotNull())
        .groupBy("city", "date", "ingested_at")
        .agg((F.sum(t) / F.count(t)).alias("_mean"))
    )
    keyed = per.groupBy("city", "date").agg(
        F.count("*").alias("_batches"),
        F.min_by("_mean", "ingested_at").alias("_first"),
        F.max_by("_mean", "ingested_at").alias("_final"),
    ).where(F.col("_batches") >= 2)
    diff = F.col("_final") - F.col("_first")
    return keyed.groupBy("city", W.report_day("date").alias("day")).agg(
        F.count("*").alias("hours"),
        F.avg(F.abs(diff)).alias("mae"),
        F.max(F.abs(diff)).alias("max_abs_error"),
        F.avg(diff).alias("bias"),
    )


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """(batch, city, hour) groups with more than one row: row count and number of distinct rows.

    Distinct rows are found by grouping on every column (NaN equal to NaN),
    which spreads exact repeats by their full content before the per-key count.
    """
    cols = schemas.column_names(schemas.WEATHER_RAW)
    exact = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    out = exact.groupBy("ingested_at", "city", "date").agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("versions")
    )
    return out.where(F.col("rows") > 1)


QUARANTINE_RULES = [
    "null_city",
    "null_date",
    "unknown_city",
    "null_temperature",
    "temperature_range",
    "negative_precipitation",
    "conflict",
]


def quarantine_bad_rows(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct raw rows tagged with the first validation rule they fail (null reason = accepted)."""
    cols = schemas.column_names(schemas.WEATHER_RAW)
    distinct = raw.groupBy(*cols).agg(F.count("*").alias("_copies")).drop("_copies")
    listed = locations.where(F.col("name").isNotNull()).select(F.col("name").alias("city")).distinct()
    listed = listed.withColumn("_listed", F.lit(True))
    w = Window.partitionBy("ingested_at", "city", "date")
    t = W.clean("temperature_2m")
    p = W.clean("precipitation")
    checked = distinct.join(listed, "city", "left").withColumn("_same_key", F.count("*").over(w))
    reason = (
        F.when(F.col("city").isNull(), "null_city")
        .when(F.col("date").isNull(), "null_date")
        .when(F.col("_listed").isNull(), "unknown_city")
        .when(t.isNull(), "null_temperature")
        .when((t < config.TEMPERATURE_MIN) | (t > config.TEMPERATURE_MAX), "temperature_range")
        .when(p < 0, "negative_precipitation")
        .when(F.col("_same_key") > 1, "conflict")
    )
    return checked.select(*cols, reason.alias("reason"))
