"""Queued backfill requests against running them one by one; checked rebuilds against plain counts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.rollup import daily_rollup
from skyledger.plans import repair
from skyledger.plans.backfill import fetched_rows
from skyledger.plans.lake import Lake
from skyledger.plans.queue import work_off_requests

RUN = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 5, 12, tzinfo=dt.timezone.utc)
LAYERS = ["weather_raw", "weather_cleaned", "weather_daily"]
DAY = dt.timedelta(days=1)


def raw_counts(lake):
    return dict(lake.read("weather_raw").groupBy("batch_day").count().collect())


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def with_requests(spark, folder, path, requests):
    lake = Lake.seed(spark, folder, path)
    spark.createDataFrame(requests, schemas.BACKFILL_REQUESTS).write.mode("overwrite").parquet(lake.path("backfill_requests"))
    return lake


def test_queue_equals_requests_run_one_by_one(spark, sf01, scratch, monkeypatch):
    seed = Lake(spark, sf01)
    held = raw_counts(seed)
    every = seed.read("payloads").select(F.col("batch_day").alias("day")).distinct()
    landed = {r[0] for r in fetched_rows(seed.read("payloads"), seed.read("locations"), every).select("batch_day").distinct().collect()}
    gap = min(d for d in landed if d not in held and d - DAY in held)
    # Made up for the test: overlapping requests, one of them twice and one without a valid window.
    spans = [(7, "missing", gap - 2 * DAY, gap), (3, "force", gap - DAY, gap + DAY), (9, "rebuild", gap - 2 * DAY, gap + 2 * DAY),
             (4, "missing", gap - 2 * DAY, gap), (5, "force", gap, gap - DAY), (6, "rebuild", gap + 400 * DAY, gap + 400 * DAY)]
    requests = [{"request_id": rid, "requested_at": RUN + n * DAY, "today": gap + 9 * DAY, "start_day": first, "end_day": last,
                 "last_days": None, "force": mode == "force", "skip_bronze": mode == "rebuild"}
                for n, (rid, mode, first, last) in enumerate(spans)]
    single = with_requests(spark, sf01, os.path.join(scratch, "single"), requests[::-1])
    jobs = {"missing": repair.backfill_missing, "force": repair.backfill_force, "rebuild": repair.rebuild_from_bronze}
    expected = {}
    for rid, mode, first, last in spans:
        before = raw_counts(single)
        jobs[mode](single, rid, RUN)
        after = raw_counts(single)
        for day in (first + n * DAY for n in range((last - first).days + 1)):
            if mode == "rebuild":
                outcome = "rebuilt" if day in before else "no_data"
            elif mode == "missing" and day in before:
                outcome = "present"
            else:
                outcome = "fetched" if day in landed else "no_data"
            expected[rid, day] = (mode, outcome, after.get(day, 0))
    assert {"fetched", "rebuilt", "present", "no_data"} == {e[1] for e in expected.values()}

    def check(lake, report):
        assert {(r.request_id, r.day): (r.mode, r.outcome, r.raw_rows) for r in report.collect()} == expected
        assert report.count() == len(expected)
        for layer in LAYERS:
            assert same(lake.read(layer), single.read(layer)), layer

    queue = with_requests(spark, sf01, os.path.join(scratch, "queue"), requests)
    replace = Lake.replace_partitions

    def stop(self, name, *rest):
        if name == "weather_daily":
            raise InterruptedError
        return replace(self, name, *rest)

    with monkeypatch.context() as m:
        m.setattr(Lake, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            work_off_requests(queue, RUN)
    check(queue, work_off_requests(queue, RUN))
    logged = queue.read("run_audit").where(F.col("run_at") == F.lit(RUN)).groupBy("batch_day").count().collect()
    assert dict(logged) == {day: 5 for (_, day), e in expected.items() if e[1] in ("fetched", "rebuilt")}
    check(queue, work_off_requests(queue, LATER))


def test_rebuild_checks_each_day_as_one_batch(spark, odd, scratch):
    lake = Lake.seed(spark, odd, os.path.join(scratch, "lake"))
    raw = lake.read("weather_raw").collect()
    days = sorted({r.batch_day for r in raw})
    first, last = days[3], days[12]
    checks = repair.rebuild_and_check(lake, RUN, first, last)
    found = {(r.batch_day, r.stage): (r.rows_checked, r.issues_found, r.status) for r in checks.collect()}
    wanted = [d for d in days if first <= d <= last]
    assert checks.count() == len(found) == 5 * len(wanted)
    for day in wanted:
        rows = [r for r in raw if r.batch_day == day]
        repeats = len(rows) - len({(r.city, r.date) for r in rows})
        outside = sum(r.temperature_2m is not None and (r.temperature_2m < -50 or 60 < r.temperature_2m) for r in rows)
        for stage, issues in (("duplicate_check", repeats), ("temperature_range", outside)):
            assert found[day, stage] == (len(rows), issues, "FAIL" if issues else "PASS")
    assert Counter(map(repr, lake.read("weather_raw").collect())) == Counter(map(repr, raw))
    affected = sorted(set(wanted) | {d + DAY for d in wanted})
    stored = lake.read("weather_daily").where(F.col("day").isin(affected))
    assert same(stored, daily_rollup(lake.read("weather_cleaned"), RUN).where(F.col("day").isin(affected)))
    logged = lake.read("run_audit").count()
    assert same(repair.rebuild_and_check(lake, RUN, first, last), checks)
    assert lake.read("run_audit").count() == logged
    assert repair.rebuild_and_check(lake, LATER, last + 999 * DAY).isEmpty()
