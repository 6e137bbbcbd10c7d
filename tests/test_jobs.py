import datetime as dt
import os

from pyspark.sql import functions as F

from skyledger.plans import incremental as inc
from skyledger.plans.lake import Lake
from skyledger.operators.rollup import daily_rollup

UTC = dt.timezone.utc
RUN1 = dt.datetime(2026, 5, 1, tzinfo=UTC)
RUN2 = dt.datetime(2026, 5, 2, tzinfo=UTC)


def counts(lake):
    return {t: lake.read(t).count() for t in ["weather_raw", "weather_cleaned", "weather_daily", "run_audit"]}


def test_daily_run_twice_changes_only_the_log(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    before = counts(lake)
    added = inc.daily_run(lake, dt.date(2026, 4, 22), RUN1).count()
    after1 = counts(lake)
    assert after1["weather_raw"] > before["weather_raw"]
    assert after1["run_audit"] == before["run_audit"] + 5
    assert after1["weather_daily"] == before["weather_daily"] + added
    second = inc.daily_run(lake, dt.date(2026, 4, 22), RUN2).count()
    after2 = counts(lake)
    assert second == 0
    assert {k: v for k, v in after2.items() if k != "run_audit"} == {
        k: v for k, v in after1.items() if k != "run_audit"}
    assert after2["run_audit"] == after1["run_audit"] + 5


def test_transform_adds_untransformed_batches_once(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    raw = lake.read("weather_raw")
    pending = raw.join(lake.read("weather_cleaned").select("ingested_at").distinct(), "ingested_at", "left_anti")
    expected = pending.count()
    before = lake.read("weather_cleaned").count()
    added = inc.transform_batches(lake, RUN1).count()
    assert added == expected
    assert lake.read("weather_cleaned").count() == before + expected
    assert inc.transform_batches(lake, RUN2).count() == 0
    assert lake.read("weather_cleaned").count() == before + expected


def test_gold_upsert_replaces_listed_days(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2030, 1, 1)]
    out1 = inc.gold_upsert_days(lake, days, RUN1)
    rows1 = sorted(map(tuple, out1.collect()), key=str)
    fresh = daily_rollup(lake.read("weather_cleaned"), RUN1).where(F.col("day").isin(days[:2])).count()
    assert out1.where(F.col("day").isin(days)).count() == fresh
    out2 = inc.gold_upsert_days(lake, days, RUN1)
    assert sorted(map(tuple, out2.collect()), key=str) == rows1
