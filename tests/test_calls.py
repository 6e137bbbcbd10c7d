"""Calls to a recorded weather service: answers, retries, landing once and ingesting."""

import datetime as dt
import json
import os

import duckdb

from skyledger import config, queries as Q
from skyledger.plans.lake import Lake
from skyledger.sources import calls

RUN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def expected_payloads(folder):
    rows = duckdb.sql(f"SELECT call_id, location_id, attempt, response_id, status, body FROM '{folder}/service_responses.parquet'").fetchall()
    best = {}
    for call, station, attempt, response, status, body in rows:
        if status == 200 and attempt <= 6 and (attempt, response) < best.get((call, station), (99, 0))[:2]:
            best[call, station] = (attempt, response, body)
    out = []
    for (_, station), (_, response, body) in best.items():
        try:
            hourly = json.loads(body)["hourly"]
        except (TypeError, ValueError):
            hourly = {}
        variables = hourly.get("variables", [None] * 13)
        out.append((response, station, *(hourly.get(k) for k in ("time", "time_end", "interval")), *variables))
    return sorted(out, key=lambda r: r[0])


def test_replay_lands_every_answer(spark, sf01):
    got = Q.fetch_payloads_replay_query(spark, sf01)
    rows = got.select("payload_id", "location_id", "start_s", "end_s", "interval_s", *config.VARIABLES).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == expected_payloads(sf01)


def test_calls_are_made_once_and_answers_ingested(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    spark.createDataFrame([(1, "A", 1.0, 1.0), (2, "B", 2.0, 2.0)], "location_id long, name string, latitude double, longitude double").write.parquet(lake.path("locations"))
    day = dt.date(2026, 4, 15)
    start = 1776211200
    answer = json.dumps({"hourly": {"time": start, "time_end": start + 7200, "interval": 3600, "variables": [[1.5, None]] * 13}})
    log = f"{scratch}/log"
    os.mkdir(log)

    def service(call, stations, attempt):
        # Made up: station 1 answers at the second attempt, 2 never, 3 with half a body.
        open(f"{log}/{call['call_id']}-{attempt}-{len(os.listdir(log))}", "w").close()
        at = dt.datetime(2026, 4, 16)
        if attempt == 1:
            raise TimeoutError
        return {s: {"response_id": 10 * call["call_id"] + s, "requested_at": at, "body": answer[: 40 if s == 3 else None]} for s in stations if s != 2}

    asked = spark.createDataFrame([(1, day, "forecast", [1, 2, 3])], "call_id long, batch_day date, endpoint string, stations array<long>")
    landed = calls.land_calls(lake, asked, service, RUN, retries=2)
    assert sorted(r.payload_id for r in landed.collect()) == [11, 13]
    assert landed.count() == 2 and calls.land_calls(lake, asked, service, RUN, retries=2).count() == 0
    assert sorted(name[:3] for name in os.listdir(log)) == ["1-1", "1-2", "1-3"]
    told = {r.location_id: (r.payload_id, r.decoded) for r in lake.read("service_calls").collect()}
    assert told == {1: (11, True), 2: (None, False), 3: (13, False)}
    assert [(r.city, r.temperature_2m) for r in lake.read("weather_raw").orderBy("date").collect()] == [("A", 1.5), ("A", None)]
    assert {r.payload_id for r in lake.read("payload_rejects").collect()} == {13}
