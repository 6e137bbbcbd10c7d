"""Nearest stations on the globe, and a check of each station's temperature against theirs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.lake import stable

EARTH_KM = 6371.0


def placed_stations(locations: DataFrame) -> DataFrame:
    """Stations with usable coordinates, and their place on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = locations.where("latitude between -90 and 90 and longitude between -180 and 180")
    return placed.select(
        "location_id", "name", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )


def great_circle_km(a: str, b: str) -> Column:
    """Haversine distance between the coordinates of two aliased tables."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lat = F.sin((lat_b - lat_a) / 2)
    half_lon = F.sin((F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")) / 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half_lat * half_lat + F.cos(lat_a) * F.cos(lat_b) * half_lon * half_lon)))


def nearest_stations(locations: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other stations of each: (location_id, neighbour_id, km); ties: least id.

    Space is cut into cubes, so neither the date line nor the poles need care.  Whoever lies within a
    cube's edge is in the same or a touching cube.  A station is settled once ``count`` others lie
    that near; the rest look again with cubes of twice the edge, until these hold the whole globe.
    """
    stations = stable(placed_stations(locations))
    total = stations.count()
    # Of stations at one place, only the first few can be among the nearest of any other.
    order = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("location_id"))
    others = stable(stations.withColumn("at_place", order).where(F.col("at_place") <= count + 1).drop("at_place"))
    edge, open_, found = min(2.0, math.sqrt(4 * math.pi * (count + 1) / max(total, 1))), stations, []
    while True:
        cube = lambda axis: F.floor(F.col(axis) / edge)
        near = [F.explode(F.sequence(cube(a) - 1, cube(a) + 1)).alias(f"c{a}") for a in "xyz"]
        asking = open_
        for column in near:
            asking = asking.select("*", column)
        held = others.select("*", *(cube(a).alias(f"c{a}") for a in "xyz"))
        pairs = asking.alias("a").join(held.alias("b"), ["cx", "cy", "cz"]).where("a.location_id <> b.location_id")
        pairs = pairs.select(F.col("a.location_id").alias("location_id"), F.col("b.location_id").alias("neighbour_id"), great_circle_km("a", "b").alias("km"))
        if edge < 2:
            pairs = pairs.where(F.col("km") <= 2 * EARTH_KM * math.asin(edge / 2) * (1 - 1e-9))
        # Equal distances may differ in their last digits.
        rank = F.row_number().over(Window.partitionBy("location_id").orderBy(F.round("km", 6), "neighbour_id"))
        ranked = stable(pairs.withColumn("rank", rank).where(F.col("rank") <= count))
        if edge >= 2:
            found.append(ranked)
            break
        settled = ranked.where(F.col("rank") == count).select("location_id")
        found.append(ranked.join(settled, "location_id", "left_semi"))
        open_ = stable(open_.join(settled, "location_id", "left_anti"))
        if open_.isEmpty():
            break
        edge = min(2.0, 2 * edge)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.drop("rank")


def stations_within(locations: DataFrame, km: float) -> DataFrame:
    """Pairs of stations at most ``km`` apart, once each: (location_id, neighbour_id), the lesser id first."""
    edge = max(1e-6, 2 * math.sin(min(math.pi, km / EARTH_KM) / 2) * (1 + 1e-9))
    cube = lambda axis: F.floor(F.col(axis) / edge)
    stations = placed_stations(locations)
    asking = stations
    for a in "xyz":
        asking = asking.withColumn(f"c{a}", F.explode(F.sequence(cube(a) - 1, cube(a) + 1)))
    held = stations.withColumns({f"c{a}": cube(a) for a in "xyz"})
    pairs = asking.alias("a").join(held.alias("b"), ["cx", "cy", "cz"]).where("a.location_id < b.location_id")
    return pairs.where(great_circle_km("a", "b") <= km).select(F.col("a.location_id").alias("location_id"), F.col("b.location_id").alias("neighbour_id"))


def neighbour_temperature_check(locations: DataFrame, daily: DataFrame, count: int = 5) -> DataFrame:
    """How far each station's daily mean temperature lies from that of its nearest stations.

    A day counts with the daily row loaded last (of several, their mean).  ``expected`` is the mean over
    the ``neighbours`` that have a value that day; days on which none has are left out.
    """
    loaded = daily.where("day is not null").groupBy("city", "day", "loaded_at").agg(F.avg(F.nanvl("avg_temperature", F.lit(None).cast("double"))).alias("mean"))
    series = loaded.groupBy("city", "day").agg(F.max_by("mean", "loaded_at").alias("mean")).where("mean is not null")
    named = placed_stations(locations).select("location_id", F.col("name").alias("city")).join(series, "city")
    compared = nearest_stations(locations, count).join(named.select(F.col("location_id").alias("neighbour_id"), "day", F.col("mean").alias("theirs")), "neighbour_id")
    expected = compared.groupBy("location_id", "day").agg(F.count("*").alias("neighbours"), F.avg("theirs").alias("expected"), F.max("km").alias("farthest_km"))
    return named.join(expected, ["location_id", "day"]).select(
        "location_id", "city", "day", F.col("mean").alias("avg_temperature"), "neighbours", "expected",
        (F.col("mean") - F.col("expected")).alias("difference"), "farthest_km",
    )
