"""The Spark cleaning and rollup against a plain-Python restatement on random rows."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger import config, schemas
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 5, 1, tzinfo=UTC)
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)

reading = st.one_of(st.none(), st.just(float("nan")), st.floats(-60, 80, allow_nan=False).map(lambda x: round(x, 3)))
row = st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 60)), reading, reading,
                reading, st.one_of(st.none(), st.sampled_from([1.0, 75.0, 95.5, 99.0])))


def r2(x):
    if x is None or math.isnan(x):
        return None
    return float(Decimal(repr(x * 100)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) / 100


def heat(t):
    if t is None:
        return "Extreme"
    for bound, label in config.HEAT_CLASSES:
        if t < bound:
            return label
    return "Extreme"


def expected(rows):
    groups = defaultdict(list)
    for city, hour, t, p, w, code in rows:
        if city is None or hour is None:
            continue
        ts = BASE + dt.timedelta(hours=hour)
        day = (ts + dt.timedelta(hours=8)).date()
        groups[(city, day)].append((ts, r2(t), r2(p), r2(w), code))
    out = {}
    for key, items in groups.items():
        ts_vals = [x[1] for x in items if x[1] is not None]
        mean = None
        if ts_vals:
            total = sum(round(v * 100) for v in ts_vals)
            mean = round(total / (len(ts_vals) * 100) * 100) / 100
        precip = [x[2] for x in items if x[2] is not None]
        counts = defaultdict(lambda: [0, None])
        for ts, t, _, _, _ in items:
            c = counts[heat(t)]
            c[0] += 1
            c[1] = ts if c[1] is None else min(c[1], ts)
        dominant = max(counts.items(), key=lambda kv: (kv[1][0], -kv[1][1].timestamp(), kv[0]))[0]
        extreme = sum(1 for x in items if x[4] is not None and int(x[4]) in config.EXTREME_CODES)
        out[key] = (mean, min(ts_vals) if ts_vals else None, round(sum(round(v * 100) for v in precip) / 100, 2),
                    dominant, extreme, len(items))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_rollup_matches_brute_force(spark, rows):
    data = []
    for city, hour, t, p, w, code in rows:
        values = {v: 1.0 for v in config.VARIABLES}
        values.update(temperature_2m=t, precipitation=p, wind_speed_10m=w, weather_code=code)
        ts = None if hour is None else BASE + dt.timedelta(hours=hour)
        data.append((BASE, city, ts, *[values[v] for v in config.VARIABLES], BASE.date()))
    raw = spark.createDataFrame(data, schemas.WEATHER_RAW)
    got = {
        (r["city"], r["day"]): (r["avg_temperature"], r["min_temperature"], r["total_precipitation"],
                                r["dominant_heat_category"], r["extreme_weather_hours"], r["hours_of_data"])
        for r in daily_rollup(silver_enrich(raw.repartition(3), RUN), RUN).collect()
    }
    assert got == expected(rows)
