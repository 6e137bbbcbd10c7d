"""Regional events against a plain union of linked hours."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from skyledger import queries as Q
from skyledger.operators.events import regional_extreme_events
from skyledger.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in v) for v in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected_events(hours, places, radius):
    """``hours`` maps (station, instant) to its greatest code."""
    parent = {h: h for h in hours}

    def root(h):
        while parent[h] != h:
            parent[h] = parent[parent[h]]
            h = parent[h]
        return h

    near = {(a, b) for a in places for b in places if a == b or km(places[a], places[b]) <= radius}
    order = sorted(hours, key=lambda h: h[1])
    for i, one in enumerate(order):
        for other in order[i + 1 :]:
            if other[1] - one[1] > HOUR:
                break
            if (one[0], other[0]) in near:
                parent[root(other)] = root(one)
    groups = defaultdict(list)
    for h in hours:
        groups[root(h)].append(h)
    out = []
    for members in groups.values():
        start, codes = min(t for _, t in members), [hours[m] for m in members if hours[m] is not None]
        out.append((min(s for s, t in members if t == start), start, max(t for _, t in members), len({s for s, _ in members}), len(members), max(codes, default=None)))
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.select("location_id", "start", "end", "stations", "station_hours", "max_code").collect()))


def test_stored_hours(spark, odd):
    placed = read_table(spark, odd, "locations").where("latitude between -90 and 90 and longitude between -180 and 180").collect()
    hours = {}
    for r in read_table(spark, odd, "weather_cleaned").where("is_extreme_weather and date is not null").collect():
        for s in placed:
            if s.name == r.city:
                code = hours.get((s.location_id, r.date))
                hours[s.location_id, r.date] = max((c for c in (code, r.weather_code) if c is not None), default=None)
    places = {s.location_id: (s.latitude, s.longitude) for s in placed}
    for radius in (200.0, 2000.0):
        got = rows(Q.regional_extreme_events_query(spark, odd, radius))
        assert got == expected_events(hours, places, radius) and got


def test_chains_over_stations_and_midnight(spark):
    # Made-up stations 100 km apart on a line that crosses the date line, with hours at odd minutes.
    rng = random.Random(4)
    places = {i: (0.0, (179.0 + 0.9 * i + 180) % 360 - 180) for i in range(12)}
    stations = [(i, f"s{i}", *p) for i, p in places.items()] + [(90, "unplaced", None, 3.0)]
    start = dt.datetime(2026, 1, 1)
    hours = {(i, start + dt.timedelta(minutes=rng.randrange(0, 12000, 20))): rng.choice([95, 96, 99, None]) for i in places for _ in range(40)}
    stored = [(f"s{i}", t, True, c) for (i, t), c in hours.items()] * 2 + [("unplaced", start, True, 99), ("s1", None, True, 99), ("s1", start, False, 99), (None, start, True, 99)]
    cleaned = spark.createDataFrame(stored, "city string, date timestamp, is_extreme_weather boolean, weather_code int")
    locations = spark.createDataFrame(stations, "location_id long, name string, latitude double, longitude double")
    for radius in (0.0, 110.0, 30000.0):
        assert rows(regional_extreme_events(cleaned, locations, radius)) == expected_events(hours, places, radius)
    assert regional_extreme_events(cleaned.where(F.lit(False)), locations).count() == 0
