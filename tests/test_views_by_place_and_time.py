"""Days of a named zone, days as known at an instant, newest deliveries and nearest stations, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from skyledger import config, queries as Q
from skyledger.operators.neighbours import nearest_stations, neighbour_temperature_check
from skyledger.operators.revisions import daily_summary_as_of
from skyledger.operators.rollup import daily_rollup, daily_rollup_in_zone
from skyledger.sources.tables import read_table

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 5, 11, tzinfo=UTC)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_days_of_a_zone_follow_its_clocks(spark, odd):
    cleaned = read_table(spark, odd, "weather_cleaned")
    same = daily_rollup_in_zone(cleaned, RUN, "Asia/Singapore")
    assert rows(same.drop("hours_in_day", "missing_hours")) == rows(daily_rollup(cleaned, RUN))
    zone, hours = ZoneInfo("America/New_York"), defaultdict(set)
    start = dt.datetime(2026, 3, 7, tzinfo=UTC)
    made = [start + dt.timedelta(hours=h) for h in range(72) if h % 10] + [dt.datetime(2026, 11, 1, 4, 30, tzinfo=UTC)]
    for t in made:
        hours[t.astimezone(zone).date()].add(t)
    # Made-up readings: only the hours matter here.
    table = spark.createDataFrame([("A", t) for t in made], "city string, date timestamp")
    more = {f.name: F.lit(None).cast(f.dataType) for f in cleaned.schema if f.name not in ("city", "date")}
    got = {r.day: (r.hours_in_day, r.missing_hours, r.hours_of_data) for r in daily_rollup_in_zone(table.withColumns(more), RUN).collect()}
    length = {dt.date(2026, 3, 8): 23.0, dt.date(2026, 11, 1): 25.0}
    assert got == {d: (length.get(d, 24.0), int(length.get(d, 24)) - len(s), len(s)) for d, s in hours.items()}


def newest(table):
    """Newest delivery and number of versions of each city and hour."""
    best, count = {}, defaultdict(int)
    number = lambda v: (False, 0.0) if v is None or math.isnan(v) else (True, v)
    for r in table.collect():
        if r.city is not None and r.date is not None:
            key = (r.ingested_at, r.batch_day, *(number(r[v]) for v in config.VARIABLES))
            count[r.city, r.date] += 1
            best[r.city, r.date] = max(key, best.get((r.city, r.date), key))
    return best, count


def test_newest_deliveries(spark, odd):
    raw = read_table(spark, odd, "weather_raw")
    best, count = newest(raw)
    state = Q.current_observations_state_query(spark, odd).collect()
    got = {(r.city, r.date): (r.ingested_at, r.batch_day, *((r[v] is not None, r[v] or 0.0) for v in config.VARIABLES)) for r in state}
    assert got == best and {(r.city, r.date): r.versions for r in state} == count

    as_of = dt.datetime(2026, 3, 1, tzinfo=UTC)
    known = raw.where(F.col("ingested_at") <= F.lit(as_of))
    summary = daily_summary_as_of(raw, as_of)
    assert rows(summary) == rows(daily_summary_as_of(known.union(known), as_of))
    hours = defaultdict(int)
    for city, date in newest(known)[0]:
        hours[city, (date + dt.timedelta(hours=8)).date()] += 1
    assert {(r.city, r.day): r.hours_of_data for r in summary.collect()} == hours


def test_quarantine_tables_hold_every_distinct_row(spark, odd):
    both = Q.quarantine_tables_query(spark, odd)
    assert rows(both.drop("target")) == rows(Q.quarantine_bad_rows_query(spark, odd))
    assert both.where((F.col("target") == "accepted") != F.col("reason").isNull()).count() == 0


def test_nearest_stations(spark):
    rng = random.Random(9)
    places = [(0.0, 179.99), (0.0, -179.99), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), (10.0, 10.0), (10.0, 10.2), (10.0, 9.8)]
    places += [(20.0, 20.0)] * 12 + [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(50 + rng.random(), 8 + rng.random()) for _ in range(60)]
    stations = [(i, f"s{i}", *p) for i, p in enumerate(places)]
    bad = [(900, "none", None, 1.0), (901, "far", 91.0, 1.0), (902, "nan", math.nan, 1.0)]
    table = spark.createDataFrame(stations + bad, "location_id long, name string, latitude double, longitude double")

    def km(a, b):
        (p, q), (r, s) = ((math.radians(x) for x in v[2:]) for v in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    expected = {(a[0], i) for a in stations for _, i in sorted((round(km(a, b), 6), b[0]) for b in stations if b is not a)[:5]}
    assert {(r.location_id, r.neighbour_id) for r in nearest_stations(table).collect()} == expected

    # Made-up means: one station in a group of three stands out, and one has no value.
    few = table.where("location_id in (5, 6, 7)")
    day = dt.date(2026, 1, 1)
    values = [("s5", day, 30.0, RUN), ("s5", day, 1.0, RUN - dt.timedelta(1)), ("s6", day, 10.0, RUN), ("s6", day, 12.0, RUN), ("s7", day, None, RUN), ("s7", None, 5.0, RUN)]
    daily = spark.createDataFrame(values, "city string, day date, avg_temperature double, loaded_at timestamp")
    got = sorted((r.city, r.avg_temperature, r.neighbours, r.expected, r.difference) for r in neighbour_temperature_check(few, daily).collect())
    assert got == [("s5", 30.0, 1, 11.0, 19.0), ("s6", 11.0, 1, 30.0, -19.0)]
