"""Consolidated readings against plain Python, merged whole and batch by batch."""

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from skyledger import config
from skyledger.operators.revisions import consolidated_readings
from skyledger.plans.curation import merge_consolidated_readings
from skyledger.plans.lake import Lake

RUN = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)


def known(name, value):
    if value is None or math.isnan(value):
        return False
    return name != "temperature_2m" or -50 <= value <= 60


def by_hand(raw):
    groups = defaultdict(list)
    for r in raw:
        if r.city is not None and r.date is not None:
            groups[r.city, r.date].append(r)
    for (city, date), rows in groups.items():
        newest = max((r.ingested_at, r.batch_day) for r in rows)
        best = {v: max(((r.ingested_at, r[v]) for r in rows if known(v, r[v])), default=None) for v in config.VARIABLES}
        carried = [v for v in config.VARIABLES if best[v] and best[v][0] < newest[0]]
        yield (newest[0], city, date, *(best[v] and best[v][1] for v in config.VARIABLES), newest[1],
               len({r.ingested_at for r in rows}), carried)


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_consolidated_readings_in_any_order_of_batches(spark, odd, scratch):
    source = Lake(spark, odd).read("weather_raw")
    expected = sorted(map(repr, by_hand(source.collect())))
    assert any(not e.endswith("[])") for e in expected)
    assert rows(consolidated_readings(source)) == expected
    lake = Lake(spark, os.path.join(scratch, "lake"))
    late = F.pmod(F.hash("ingested_at"), F.lit(2)) == 0
    for part in (source.where(late), source.where(~late)):
        lake.append("weather_raw", part)
        merged = merge_consolidated_readings(lake, RUN)
    assert rows(merged) == expected
    assert rows(merge_consolidated_readings(lake, RUN)) == expected


def test_empty_table(spark, scratch):
    assert merge_consolidated_readings(Lake(spark, os.path.join(scratch, "none")), RUN).isEmpty()
