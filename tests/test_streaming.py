"""Streams end in the same state as the batch plans they mirror, also across restarts."""

import datetime as dt
import math
import os

from skyledger import schemas
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def same(a, b):
    assert _rows(a) == _rows(b)


def land(rows, path):
    """Land rows as the next file of a stream's source folder."""
    import time

    rows.coalesce(1).write.mode("append").parquet(path)
    time.sleep(1.1)


def test_means_round_as_doubles(spark):
    """Made-up readings whose means, 9.995 and 0.545, lie just below and just above a tie."""
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    values = {"a": (9.99, 10.0), "b": (0.54, 0.55)}
    rows = [(stamp, city, stamp, *[v] * 13, stamp.date()) for city, pair in values.items() for v in pair]
    got = daily_rollup(silver_enrich(spark.createDataFrame(rows, schemas.WEATHER_RAW), stamp), stamp)
    assert {r.city: r.avg_temperature for r in got.collect()} == {"a": 9.99, "b": 0.55}
