"""Approximate queries against exact brute force, and the shape of the main physical plans."""

import math
import os

from pyspark.sql import functions as F

from skyledger import queries as Q
from skyledger.functions import weather as W
from skyledger.sources.tables import read_table


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    got = {r["day"]: r for r in Q.temperature_percentiles_approx_query(spark, sf01).collect()}
    cleaned = read_table(spark, sf01, "weather_cleaned")
    t = W.clean("temperature_2m")
    values = cleaned.where(F.col("day").isNotNull() & t.isNotNull()).groupBy("day").agg(
        F.sort_array(F.collect_list(t)).alias("v")).collect()
    assert len(values) == len(got)
    for row in values:
        v = row["v"]
        n = len(v)
        out = got[row["day"]]
        assert out["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == out[name]]
            assert ranks, (row["day"], name)
            assert min(abs(r - exact) for r in ranks) <= slack, (row["day"], name)


def test_distinct_stations_within_error(spark, odd):
    got = {r["day"]: r for r in Q.distinct_stations_approx_query(spark, odd).collect()}
    raw = read_table(spark, odd, "weather_raw").where(F.col("city").isNotNull() & F.col("date").isNotNull())
    exact = raw.groupBy(W.report_day("date").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("city").alias("stations")).collect()
    assert len(exact) == len(got)
    close = 0
    for row in exact:
        out = got[row["day"]]
        assert out["rows"] == row["rows"]
        err = abs(out["stations"] - row["stations"]) / row["stations"]
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_rollup_is_one_shuffle_without_python(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(Q.daily_rollup_from_raw_query(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_of(Q.diurnal_profile_query(spark, sf01))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "wind_speed_10m" not in read_schema and "temperature_2m" in read_schema


def above_shuffles(plan):
    """The steps that run after the last shuffle or broadcast: the first lines of a plan."""
    lines = plan.splitlines()
    return "\n".join(lines[: next(i for i, line in enumerate(lines) if "Exchange" in line)])


def test_lists_of_absent_stations_are_formed_after_the_last_shuffle(spark, sf01):
    plan = plan_of(Q.city_completeness_check_query(spark, sf01))
    assert "array_except" in above_shuffles(plan)
    assert "Generate" not in plan


def test_report_forms_lists_of_absent_stations_after_the_last_shuffle(spark, sf01):
    plan = plan_of(Q.quality_report_query(spark, sf01))
    assert "array_except" in above_shuffles(plan)
    assert plan.count("Generate ") == 1


def test_verdict_forms_no_lists_of_absent_stations(spark, sf01):
    plan = plan_of(Q.quality_verdict_query(spark, sf01))
    assert "collect_list" not in plan and "array_except" not in plan
    assert plan.count("Generate ") == 1
