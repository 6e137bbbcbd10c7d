"""Filling single stations' missing days: what is added, what stays, reruns and interrupted runs."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators.rollup import daily_rollup
from skyledger.plans.gaps import fill_station_gaps
from skyledger.plans.incremental import transform_batches
from skyledger.plans.lake import Lake
from skyledger.sources import calls
from skyledger.sources import payloads as P

RUN = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)
TABLES = ["locations", "weather_raw", "weather_cleaned", "weather_daily", "run_audit", "service_responses"]


def rows(df, *without):
    return Counter(map(repr, df.drop(*without).collect()))


def fill(lake):
    return fill_station_gaps(lake, calls.recorded_calls(lake.read("service_responses")), calls.recorded_answers, RUN)


def test_only_absent_stations_are_added(spark, scratch, monkeypatch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake, stopped = (Lake.seed(spark, source, f"{scratch}/{name}", TABLES) for name in ("whole", "stopped"))
    transform_batches(lake, RUN)
    before = {name: rows(lake.read(name)) for name in ("weather_raw", "weather_cleaned")}
    held = {(r.city, r.batch_day) for r in lake.read("weather_raw").select("city", "batch_day").distinct().collect()}
    days = {r[0] for r in lake.read("service_responses").select("batch_day").distinct().collect()}
    fetchable = lake.read("locations").where("latitude is not null and longitude is not null").collect()
    gaps = {(s.location_id, d): s.name for s in fetchable for d in days if (s.name, d) not in held}

    result = rows(fill(lake))
    best = {}
    for p in P.valid_payloads(lake.read("payloads"), lake.read("locations")).collect():
        key = p.location_id, p.batch_day
        if key in gaps:
            best[key] = max(best.get(key, (p.requested_at, p.payload_id, p)), (p.requested_at, p.payload_id, p))
    expected = Counter()
    for (station, day), (_, _, p) in best.items():
        for i, second in enumerate(range(p.start_s, p.end_s, p.interval_s)):
            expected[gaps[station, day], day, second, p.temperature_2m[i]] += 1
    after = {name: lake.read(name) for name in before}
    filled = after["weather_raw"].join(spark.createDataFrame([(gaps[k], k[1]) for k in best], "city string, batch_day date"), ["city", "batch_day"], "left_semi")
    assert best and Counter(map(tuple, filled.select("city", "batch_day", F.unix_seconds("date"), "temperature_2m").collect())) == expected
    for name, old in before.items():
        now = rows(after[name])
        assert not old - now and sum((now - old).values()) == sum(expected.values())
    assert {(r.location_id, r.batch_day) for r in lake.read("station_gaps").collect()} == gaps.keys() - best.keys()

    touched = {(dt.datetime.fromtimestamp(s, dt.timezone.utc) + dt.timedelta(hours=8)).date() for _, _, s, _ in expected}
    fresh = daily_rollup(lake.read("weather_cleaned"), RUN).where(F.col("day").isin(touched))
    columns = lake.read("weather_daily").columns
    assert result == rows(fresh.select(columns)) == rows(lake.read("weather_daily").where(F.col("day").isin(touched)))
    checks = Counter(r.batch_day for r in lake.read("run_audit").where(F.col("run_at") == F.lit(RUN)).collect())
    assert checks == {day: 5 for _, day in best}

    # A run that stops between the cleaned and the raw layer is finished by the next.
    write = Lake.replace_partitions

    def stop(self, name, *args):
        if name == "weather_raw":
            raise InterruptedError
        write(self, name, *args)

    monkeypatch.setattr(Lake, "replace_partitions", stop)
    with pytest.raises(InterruptedError):
        fill(stopped)
    monkeypatch.setattr(Lake, "replace_partitions", write)
    assert rows(fill(stopped)) == result and fill(stopped).count() == 0
    for name in ("weather_raw", "weather_cleaned", "weather_daily", "station_gaps"):
        assert rows(stopped.read(name)) == rows(lake.read(name)), name
