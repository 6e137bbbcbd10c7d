import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup
from skyledger.sources.tables import read_table
from skyledger import sqltext

from oracle import assert_same

RUN_TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def test_silver_enrich_matches_sql(spark, odd):
    raw = read_table(spark, odd, "weather_raw")
    sql = sqltext.load("skyledger.operators", "silver_enrich", run_ts=RUN_TS, raw="weather_raw")
    assert_same(silver_enrich(raw, RUN_TS), odd, sql)


def test_daily_rollup_matches_sql(spark, odd):
    cleaned = read_table(spark, odd, "weather_cleaned")
    sql = sqltext.load("skyledger.operators", "daily_rollup", run_ts=RUN_TS, cleaned="weather_cleaned")
    assert_same(daily_rollup(cleaned, RUN_TS), odd, sql)


def test_daily_rollup_from_raw_matches_sql(spark, sf01):
    raw = read_table(spark, sf01, "weather_raw")
    enrich_sql = sqltext.load("skyledger.operators", "silver_enrich", run_ts=RUN_TS, raw="weather_raw")
    sql = sqltext.load("skyledger.operators", "daily_rollup", run_ts=RUN_TS, cleaned=f"({enrich_sql})")
    assert_same(daily_rollup(silver_enrich(raw, RUN_TS), RUN_TS), sf01, sql)
