"""Landed weather-service responses: validation, explosion into hourly rows, and rejects.

A payload holds, for one location and requested day, a time axis (start, end
and step in epoch seconds, end excluded) and one array per variable.  Values
are bound to hours by array position, never by row order.  A payload that
cannot be decoded is rejected whole with a reason; the rest of the batch goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.functions import weather as W


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: a retried landing repeats the whole row.

    Copies are whole-row equal, so a full-row ``distinct`` removes them: a hash
    aggregate whose map side already collapses copies landed in the same task
    (a per-key "keep any row" aggregate would carry the arrays in its buffer
    and fall back to sorting every payload).
    """
    return payloads.distinct()


def _decodable() -> Column:
    s, e, i = F.col("start_s"), F.col("end_s"), F.col("interval_s")
    ok = s.isNotNull() & e.isNotNull() & i.isNotNull() & (i > 0) & (e > s)
    return ok & (F.pmod(e - s, F.when(i > 0, i)) == 0)


def classify_payloads(payloads: DataFrame, locations: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct payloads with ``reason`` (null when valid) and ``expected_steps``.

    A stream removes copies itself (within a watermark) and passes ``dedupe=False``.
    """
    known = locations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    p = (distinct_payloads(payloads) if dedupe else payloads).join(known, "location_id", "left")
    steps = F.when(_decodable(), (F.col("end_s") - F.col("start_s")) / F.col("interval_s")).cast("long")
    any_null = F.lit(False)
    wrong_size = F.lit(False)
    for v in config.VARIABLES:
        any_null = any_null | F.col(v).isNull()
        wrong_size = wrong_size | (F.size(v) != F.col("_steps"))
    p = p.withColumn("_steps", steps)
    reason = (
        F.when(F.col("_known").isNull(), "unknown_location")
        .when(~F.coalesce(_decodable(), F.lit(False)), "undecodable")
        .when(any_null, "missing_array")
        .when(wrong_size, "length_mismatch")
    )
    expected = F.when(F.col("_known").isNotNull(), F.col("_steps"))
    return p.withColumn("reason", reason).withColumn("expected_steps", expected).drop("_known", "_steps")


def payload_rejects(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Payloads that cannot become rows, each with the first reason that applies."""
    c = classify_payloads(payloads, locations)
    return c.where(F.col("reason").isNotNull()).select(
        "payload_id", "location_id", "batch_day", "reason", "expected_steps"
    )


def valid_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    return classify_payloads(payloads, locations).where(F.col("reason").isNull()).drop("reason")


def explode_payloads(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per valid payload and step: the hour from the time axis, values by position, NaN as null.

    ``posexplode`` over the zipped arrays keeps position and values together; the
    hour is start + position * step, so the end of the axis is never produced.
    """
    names = locations.select("location_id", F.col("name").alias("city"))
    # Name each payload before exploding it: the join then moves one row per payload, not per hour.
    named = valid.join(names, "location_id")
    zipped = named.select(
        "payload_id", "location_id", "city", "batch_day", "requested_at", "start_s", "interval_s",
        F.posexplode(F.arrays_zip(*config.VARIABLES)).alias("_pos", "_v"),
    )
    rows = zipped.select(
        "payload_id",
        "location_id",
        "city",
        F.timestamp_seconds(F.col("start_s") + F.col("_pos") * F.col("interval_s")).alias("date"),
        *[W.clean(F.col("_v")[v]).alias(v) for v in config.VARIABLES],
        F.col("requested_at").alias("ingested_at"),
        "batch_day",
    )
    return rows


def payload_to_rows(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid landed payloads as one row per location and hour, named after their location."""
    rows = explode_payloads(valid_payloads(payloads, locations), locations)
    return rows.drop("ingested_at", "batch_day")


def as_raw_rows(exploded: DataFrame) -> DataFrame:
    """Exploded payload rows in the raw layer's column order."""
    return exploded.select(*schemas.column_names(schemas.WEATHER_RAW))


def fetch_requests(locations: DataFrame, days: list[dt.date], today: dt.date) -> DataFrame:
    """One request per fetchable location (both coordinates known) and distinct day, routed by age.

    Days older than ``ARCHIVE_AFTER_DAYS`` before ``today`` go to the archive
    endpoint, the rest (future days included) to the forecast endpoint.  The
    day list is a small parameter expanded with ``explode``, not a join.
    """
    day_list = F.array(*[F.lit(d) for d in sorted(set(days))])
    fetchable = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    req = fetchable.select("location_id", "name", "latitude", "longitude", F.explode(day_list).alias("day"))
    endpoint = F.when(F.datediff(F.lit(today), F.col("day")) >= config.ARCHIVE_AFTER_DAYS, "archive").otherwise(
        "forecast"
    )
    return req.withColumn("endpoint", endpoint)


def unfetched_locations(locations: DataFrame, payloads: DataFrame, day: dt.date) -> DataFrame:
    """Fetchable locations without a valid payload for ``day``, with how many rejected payloads they had."""
    classified = classify_payloads(payloads.where(F.col("batch_day") == F.lit(day)), locations)
    per_loc = classified.groupBy("location_id").agg(
        F.count_if(F.col("reason").isNull()).alias("_valid"), F.count("*").alias("payloads_seen")
    )
    fetchable = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = fetchable.join(per_loc, "location_id", "left")
    return joined.where(F.coalesce(F.col("_valid"), F.lit(0)) == 0).select(
        "location_id", "name", F.coalesce("payloads_seen", F.lit(0)).cast("long").alias("payloads_seen")
    )


def chosen_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location and batch day, the valid payload requested last (ties: greatest payload_id)."""
    valid = valid_payloads(payloads, locations)
    newest = F.max(F.struct("requested_at", "payload_id"))["payload_id"]
    best = valid.groupBy("location_id", "batch_day").agg(newest.alias("payload_id"))
    return valid.join(best, ["location_id", "batch_day", "payload_id"], "left_semi")
