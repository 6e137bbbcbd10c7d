"""Backfill, force and rebuild on a lake seeded from the sf0.01 tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skyledger import queries as Q
from skyledger.functions import weather as W
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup
from skyledger.plans import repair
from skyledger.plans.backfill import backfill_window, fetched_rows, planned_days
from skyledger.plans.lake import Lake
from skyledger.sources.tables import read_table

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 5, 3, tzinfo=UTC)
RUN2 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def window_days(lake, request_id):
    req = lake.read("backfill_requests").where(F.col("request_id") == request_id)
    return planned_days(backfill_window(req)).select("day")


def fresh_daily(lake, days):
    cleaned = lake.read("weather_cleaned")
    return daily_rollup(cleaned, RUN).where(F.col("day").isin(days))


def rows_set(df):
    return sorted(map(repr, df.collect()))


def test_backfill_missing_lands_days_once(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    rid = Q.pick_request(spark, sf01, ["missing"], True)
    held = {r[0] for r in lake.read("weather_raw").select("batch_day").distinct().collect()}
    want = [d for d in (r[0] for r in window_days(lake, rid).collect()) if d not in held]
    expected_rows = fetched_rows(lake.read("payloads"), lake.read("locations"),
                                 spark.createDataFrame([(d,) for d in want], "day date"))
    fetched = sorted({r[0] for r in expected_rows.select("batch_day").distinct().collect()})
    assert fetched, "the chosen request should land at least one day"
    audit_before = lake.read("run_audit").count()
    out = repair.backfill_missing(lake, rid, RUN)
    raw = lake.read("weather_raw").where(F.col("batch_day").isin(fetched))
    assert rows_set(raw) == rows_set(expected_rows.select(*raw.columns))
    assert raw.where(F.col("ingested_at") != W.local_midnight("batch_day")).count() == 0
    cleaned = lake.read("weather_cleaned").where(F.col("batch_day").isin(fetched))
    assert cleaned.count() == raw.count()
    assert cleaned.where(F.col("transformed_at") != W.ts_literal(RUN)).count() == 0
    affected = sorted(set(fetched) | {d + dt.timedelta(days=1) for d in fetched})
    assert rows_set(out) == rows_set(fresh_daily(lake, affected))
    assert rows_set(lake.read("weather_daily").where(F.col("day").isin(affected))) == rows_set(out)
    assert lake.read("run_audit").count() == audit_before + 5 * len(fetched)
    again = repair.backfill_missing(lake, rid, RUN2)
    assert again.count() == 0
    assert lake.read("weather_raw").count() == Lake(spark, lake.root).read("weather_raw").count()


def test_backfill_force_replaces_raw_and_cleaned(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    rid = Q.pick_request(spark, sf01, ["force", "missing"], True)
    days = [r[0] for r in window_days(lake, rid).collect()]
    expected_rows = fetched_rows(lake.read("payloads"), lake.read("locations"),
                                 spark.createDataFrame([(d,) for d in days], "day date"))
    fetched = sorted({r[0] for r in expected_rows.select("batch_day").distinct().collect()})
    untouched_before = rows_set(lake.read("weather_raw").where(~F.col("batch_day").isin(fetched)))
    repair.backfill_force(lake, rid, RUN)
    raw = lake.read("weather_raw")
    assert rows_set(raw.where(F.col("batch_day").isin(fetched))) == rows_set(expected_rows.select(*raw.columns))
    assert rows_set(raw.where(~F.col("batch_day").isin(fetched))) == untouched_before
    cleaned = lake.read("weather_cleaned").where(F.col("batch_day").isin(fetched))
    assert rows_set(cleaned) == rows_set(silver_enrich(expected_rows, RUN).select(*cleaned.columns))
    first = {t: lake.read(t).count() for t in ["weather_raw", "weather_cleaned", "weather_daily"]}
    repair.backfill_force(lake, rid, RUN)
    assert {t: lake.read(t).count() for t in first} == first


def test_rebuild_leaves_raw_and_rebuilds_cleaned(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    rid = Q.pick_request(spark, sf01, ["rebuild"], False)
    raw_before = rows_set(lake.read("weather_raw"))
    out = repair.rebuild_from_bronze(lake, rid, RUN)
    assert rows_set(lake.read("weather_raw")) == raw_before
    held = {r[0] for r in lake.read("weather_raw").select("batch_day").distinct().collect()}
    days = sorted(d for d in (r[0] for r in window_days(lake, rid).collect()) if d in held)
    raw_days = lake.read("weather_raw").where(F.col("batch_day").isin(days))
    assert rows_set(out) == rows_set(silver_enrich(raw_days, RUN))
    assert rows_set(lake.read("weather_cleaned").where(F.col("batch_day").isin(days))) == rows_set(out)
    affected = sorted(set(days) | {d + dt.timedelta(days=1) for d in days})
    got = lake.read("weather_daily").where(F.col("day").isin(affected))
    assert rows_set(got) == rows_set(fresh_daily(lake, affected))


def test_payloads_of_a_day_are_not_gathered_in_one_task(spark, sf01):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        payloads = read_table(spark, sf01, "payloads")
        days = payloads.select(F.col("batch_day").alias("day")).distinct()
        rows = fetched_rows(payloads, read_table(spark, sf01, "locations"), days)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [batch_day" in plan and "SortMergeJoin [batch_day" not in plan
