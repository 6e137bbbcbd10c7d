"""Extreme weather followed across stations: hours of neighbouring stations joined into regional events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import placed_stations, stations_within
from skyledger.plans.lake import stable

#: Extreme hours further apart than this are not linked.
REACH = dt.timedelta(hours=1)


def extreme_spells(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    """Runs of extreme hours of one station, each at most an hour after the one before.

    Columns: ``location_id``, ``start``, ``end``, ``hours`` (distinct instants) and ``max_code``.
    """
    hours = cleaned.where("is_extreme_weather and date is not null").groupBy(F.col("city").alias("name"), "date").agg(F.max("weather_code").alias("code"))
    own = placed_stations(locations).select("location_id", "name").join(hours, "name")
    order = Window.partitionBy("location_id").orderBy("date")
    begins = F.coalesce((F.col("date") > F.lag("date").over(order) + F.lit(REACH)).cast("int"), F.lit(1))
    numbered = own.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy("location_id", "number").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count("*").alias("hours"), F.max("code").alias("max_code"),
    ).drop("number")


def _day_number(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / 86400)


def regional_extreme_events(cleaned: DataFrame, locations: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """Events of extreme hours connected by links, directly or through others.

    Two extreme hours are linked if they are at most an hour apart and their stations at most
    ``radius_km``.  Within a spell no instant is more than an hour from the next, so two spells hold
    linked hours exactly if their spans come within an hour of each other.  Only spells are
    compared, and only with those of near stations on the same days.  ``location_id`` is the least of
    the stations with which the event starts.  Stations without usable coordinates take no part.
    """
    spells = stable(extreme_spells(cleaned, locations).withColumn("spell", F.monotonically_increasing_id()))
    first = _day_number(F.col("start"))
    dated = spells.select("location_id", "spell", "start", (F.col("end") + F.lit(REACH)).alias("until"), first.alias("first_day"))
    dated = dated.withColumn("day", F.explode(F.sequence("first_day", _day_number(F.col("until")))))
    theirs = dated.select(F.col("location_id").alias("neighbour_id"), "day", *(F.col(c).alias(f"their_{c}") for c in ("spell", "start", "until", "first_day")))
    met = dated.join(stations_within(locations, radius_km), "location_id").join(theirs, ["neighbour_id", "day"])
    # Spells that share several days are paired on the first of them.
    links = met.where("start <= their_until and their_start <= until and day = greatest(first_day, their_first_day)").select("spell", "their_spell")
    events = spells.join(connected_components(links), F.col("spell") == F.col("node"), "left").withColumn("event", F.coalesce("component", "spell"))
    return events.groupBy("event").agg(
        F.min(F.struct("start", "location_id"))["location_id"].alias("location_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.count_distinct("location_id").alias("stations"), F.sum("hours").alias("station_hours"), F.max("max_code").alias("max_code"),
    ).drop("event")
