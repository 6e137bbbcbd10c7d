"""Boundary cases of the cleaning rules, the rollup, the five checks and payload decoding.

Stations, readings and payloads here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.functions import weather as W
from skyledger.operators import quality
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup
from skyledger.sources import payloads as P

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 5, 1, tzinfo=UTC)
NAN = float("nan")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_weather_code_truncates(spark):
    assert one_col(spark, [3.0, 94.9, None, NAN, -2.7], W.truncated_code) == [3, 94, None, None, -2]


def test_hundredths_round_half_to_even_on_the_double(spark):
    got = one_col(spark, [27.400001, 0.125, 0.545, 1.015, 9.995, None, NAN], W.hundredth)
    assert got[:5] == [27.4, 0.12, 0.55, 1.01, 9.99]
    assert got[5] is None and got[6] is None


def test_classes_follow_rounded_readings(spark):
    heat = one_col(spark, [9.995, 9.996, 10, 17.99, 18, 24.99, 25, 31.99, 32, None, NAN],
                   lambda c: W.heat_category(W.hundredth(c)))
    assert heat == ["Cold", "Cool", "Cool", "Cool", "Warm", "Warm", "Hot", "Hot", "Extreme", "Extreme", "Extreme"]
    rain = one_col(spark, [0, 0.004, 0.01, -0.5, 0.99, 1, 4.99, 5, None, NAN],
                   lambda c: W.rain_category(W.hundredth(c)))
    assert rain == ["None", "None", "Light", "Light", "Light", "Moderate", "Moderate", "Heavy", "Heavy", "Heavy"]
    wind = one_col(spark, [9.99, 10, 29.99, 30, 59.99, 60, None, NAN], lambda c: W.wind_category(W.hundredth(c)))
    assert wind == ["Calm", "Breezy", "Breezy", "Windy", "Windy", "Storm", "Storm", "Storm"]
    codes = one_col(spark, [74, 75, 77, 78, 84, 85, 86, 87, 94, 95, 99, 100, None],
                    lambda c: W.is_extreme(W.truncated_code(c)))
    assert codes == [False, True, True, False, False, True, True, False, False, True, True, False, False]


def test_feels_hotter_is_strict_after_rounding(spark):
    df = spark.createDataFrame([(20.0, 22.0), (20.0, 22.004), (20.0, 22.01), (20.0, None), (NAN, 30.0)],
                               "t double, a double")
    got = [r[0] for r in df.select(W.feels_hotter(W.hundredth("a"), W.hundredth("t"))).collect()]
    assert got == [False, False, True, False, False]


def test_report_day_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 15, tzinfo=UTC),), (dt.datetime(2026, 3, 1, 16, tzinfo=UTC),)],
                               "ts timestamp")
    assert [r[0] for r in df.select(W.report_day("ts")).collect()] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def raw_row(city, hour, temp=20.0, precip=0.0, wind=5.0, code=1.0, ingested=None, batch_day=dt.date(2026, 3, 1)):
    values = {v: 1.0 for v in config.VARIABLES}
    values.update(temperature_2m=temp, precipitation=precip, wind_speed_10m=wind, weather_code=code,
                  apparent_temperature=temp)
    ts = None if hour is None else dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    return (ingested or dt.datetime(2026, 3, 1, 0, 5, tzinfo=UTC), city, ts,
            *[values[v] for v in config.VARIABLES], batch_day)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_RAW)


def test_dominant_label_ties_go_to_the_earliest_first_hour(spark):
    # Warm, Hot, Hot, Warm in hour order: both twice; Warm was seen first.
    rows = [raw_row("A", h, temp=t) for h, t in enumerate([20.0, 26.0, 26.0, 20.0])]
    out = daily_rollup(silver_enrich(raw_df(spark, rows), RUN), RUN).collect()
    assert len(out) == 1 and out[0]["dominant_heat_category"] == "Warm"


def test_all_missing_precipitation_sums_to_zero(spark):
    rows = [raw_row("A", h, precip=None) for h in range(3)] + [raw_row(None, 4), raw_row("A", None)]
    out = daily_rollup(silver_enrich(raw_df(spark, rows), RUN), RUN).collect()
    assert len(out) == 1
    assert out[0]["total_precipitation"] == 0.0 and out[0]["max_precipitation"] is None
    assert out[0]["hours_of_data"] == 3


def test_means_are_exact_then_rounded_half_to_even(spark):
    rows = [raw_row("A", 0, temp=0.01), raw_row("A", 1, temp=0.02)]
    out = daily_rollup(silver_enrich(raw_df(spark, rows), RUN), RUN).first()
    assert out["avg_temperature"] == 0.02


CITIES = ["Alpha", "Beta", "Gamma", "Delta", "Epsilon"]


def clean_batch():
    return [raw_row(c, h) for c in CITIES for h in range(24)]


def locations(spark):
    return spark.createDataFrame([(i, c, 1.0, 1.0) for i, c in enumerate(CITIES)], schemas.LOCATIONS)


def checks(spark, rows):
    return {r["stage"]: (r["rows_checked"], r["issues_found"], r["details"])
            for r in quality.quality_report(raw_df(spark, rows), locations(spark)).collect()}


def test_clean_batch_passes_everything(spark):
    got = checks(spark, clean_batch())
    assert got["row_count"] == (120, 0, "Expected 120 rows, got 120")
    assert got["null_check"] == (120, 0, "No nulls found")
    assert got["temperature_range"] == (120, 0, "All temperatures in range")
    assert got["city_completeness"] == (120, 0, "All cities present")
    assert got["duplicate_check"] == (120, 0, "No duplicates found")


def test_faults_are_counted(spark):
    got = checks(spark, [r for r in clean_batch() if r[1] != "Gamma"])
    assert got["row_count"] == (96, 1, "Expected 120 rows, got 96")
    assert got["city_completeness"] == (96, 1, "Missing cities: {'Gamma'}")
    rows = clean_batch()
    for i in range(3):
        rows[i] = raw_row("Alpha", i, temp=None)
    rows[5] = raw_row("Alpha", 5, precip=NAN)
    rows[30] = raw_row("Beta", 6, temp=-50.0)
    rows[31] = raw_row("Beta", 7, temp=60.0)
    rows[32] = raw_row("Beta", 8, temp=-50.01)
    rows[33] = raw_row("Beta", 9, temp=60.01)
    got = checks(spark, rows)
    assert got["null_check"] == (120, 2, "Nulls found: {'temperature_2m': 3, 'precipitation': 1}")
    assert got["temperature_range"] == (120, 2, "2 rows outside -50 to 60°C")
    dup = clean_batch() + [raw_row("Alpha", 0), raw_row("Alpha", 0)]
    assert checks(spark, dup)["duplicate_check"] == (122, 2, "2 duplicate rows found")
    nulldate = clean_batch()
    nulldate[24] = raw_row("Beta", None)
    nulldate[25] = raw_row("Beta", None)
    got = checks(spark, nulldate)
    assert got["null_check"][1] == 1 and got["duplicate_check"][1] == 1
    extra = clean_batch() + [raw_row("Zeta", h) for h in range(24)]
    got = checks(spark, extra)
    assert got["row_count"] == (144, 1, "Expected 120 rows, got 144")
    assert got["city_completeness"][1] == 0


def test_empty_batch_reports_all_missing(spark):
    empty = raw_df(spark, [])
    key = spark.createDataFrame([(dt.datetime(2026, 3, 1, tzinfo=UTC),)], "ingested_at timestamp")
    got = {r["stage"]: r for r in quality.quality_report(empty, locations(spark), batches=key).collect()}
    assert got["row_count"]["rows_checked"] == 0 and got["row_count"]["issues_found"] == 1
    assert got["city_completeness"]["issues_found"] == 5
    assert got["city_completeness"]["details"] == (
        "Missing cities: {'Alpha', 'Beta', 'Delta', 'Epsilon', 'Gamma'}")


def payload(pid, loc, n=24, start=1772323200, step=3600, end=None, null_array=False, nan_at=None):
    arrays = []
    for i, _ in enumerate(config.VARIABLES):
        vals = [float(i * 100 + h) for h in range(n)]
        if nan_at is not None and i == 0:
            vals[nan_at] = NAN
        arrays.append(None if (null_array and i == 3) else vals)
    end = (None if start is None else start + 24 * step) if end is None else end
    return (pid, loc, dt.date(2026, 3, 1), "forecast", dt.datetime(2026, 3, 1, tzinfo=UTC), start, end, step, *arrays)


def test_payload_rows_and_rejects(spark):
    rows = [payload(1, 0, nan_at=3), payload(1, 0, nan_at=3), payload(2, 1, n=23), payload(3, 2, null_array=True),
            payload(4, 9), payload(5, 3, start=None), payload(6, 4, step=7 * 3600, end=1772323200 + 86400)]
    landed = spark.createDataFrame(rows, schemas.PAYLOADS)
    out = P.payload_to_rows(landed, locations(spark))
    assert out.count() == 24
    first = out.orderBy("date").collect()
    assert first[0]["date"] == dt.datetime(2026, 3, 1, 0, 0) and first[-1]["date"] == dt.datetime(2026, 3, 1, 23, 0)
    assert first[3]["temperature_2m"] is None and first[4]["temperature_2m"] == 4.0
    assert first[5]["cloud_cover"] == 1205.0
    rejects = {r["payload_id"]: (r["reason"], r["expected_steps"]) for r in
               P.payload_rejects(landed, locations(spark)).collect()}
    assert rejects == {2: ("length_mismatch", 24), 3: ("missing_array", 24), 4: ("unknown_location", None),
                       5: ("undecodable", None), 6: ("undecodable", None)}


def test_reporting_offset_is_a_parameter(spark):
    rows = [raw_row("A", h) for h in range(24)]
    utc = daily_rollup(silver_enrich(raw_df(spark, rows), RUN, offset_hours=0), RUN, offset_hours=0).collect()
    sgt = daily_rollup(silver_enrich(raw_df(spark, rows), RUN), RUN).collect()
    assert [(r["day"], r["hours_of_data"]) for r in utc] == [(dt.date(2026, 3, 1), 24)]
    assert sorted((r["day"], r["hours_of_data"]) for r in sgt) == [(dt.date(2026, 3, 1), 16), (dt.date(2026, 3, 2), 8)]
