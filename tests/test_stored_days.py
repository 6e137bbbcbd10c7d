"""Jobs that write daily summaries go by the hour of a cleaned row, not by the day stored with it."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skyledger import queries as Q
from skyledger.operators.rollup import daily_rollup
from skyledger.plans import incremental as inc
from skyledger.plans import repair
from skyledger.plans.lake import Lake
from skyledger.sources.tables import read_table

RUN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def misdated_lake(spark, source, root):
    """A lake in which every fifth cleaned row is stored under a pending day and others under none."""
    lake = Lake.seed(spark, source, root)
    pending = lake.read("weather_cleaned").select(F.max("day")).first()[0]
    pick = F.pmod(F.xxhash64("city", "date"), F.lit(5))
    day = F.when(pick == 0, F.lit(pending)).when(pick > 1, F.col("day"))
    rows = read_table(spark, source, "weather_cleaned").withColumn("day", day)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_day", "day").parquet(
        lake.path("weather_cleaned"))
    return lake


def by_day(df):
    out = {}
    for r in df.drop("loaded_at").collect():
        out.setdefault(r["day"], []).append(repr(r))
    return {d: sorted(v) for d, v in out.items()}


JOBS = {
    "refresh": lambda lake, ids, run: inc.gold_refresh(lake, run, gate=20),
    "upsert": lambda lake, ids, run: inc.gold_upsert_days(lake, [dt.date(2026, 3, 1), dt.date(2026, 3, 5)], run),
    "missing": lambda lake, ids, run: repair.backfill_missing(lake, ids["missing"], run),
    "force": lambda lake, ids, run: repair.backfill_force(lake, ids["force"], run),
    "rebuild": lambda lake, ids, run: repair.rebuild_from_bronze(lake, ids["rebuild"], run),
    "run": lambda lake, ids, run: inc.daily_run(lake, dt.date(2026, 4, 22), run),
}


def test_written_days_are_whole_and_others_stay(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = misdated_lake(spark, source, os.path.join(scratch, "lake"))
    ids = {
        "missing": Q.pick_request(spark, source, ["missing"], True),
        "force": Q.pick_request(spark, source, ["force", "missing"], True),
        "rebuild": Q.pick_request(spark, source, ["rebuild"], False),
    }
    for number, (name, job) in enumerate(JOBS.items()):
        run = RUN + dt.timedelta(hours=number)
        before = by_day(lake.read("weather_daily"))
        job(lake, ids, run)
        stamped = lake.read("weather_daily").where(F.col("loaded_at") == F.lit(run))
        written = {r[0] for r in stamped.select("day").collect()}
        after, fresh = by_day(lake.read("weather_daily")), by_day(daily_rollup(lake.read("weather_cleaned"), run))
        assert written or name == "run", name
        assert {d: after[d] for d in written} == {d: fresh[d] for d in written}, name
        others = {d: v for d, v in before.items() if d not in written}
        assert {d: v for d, v in after.items() if d not in written} == others, name
    # Rows that an earlier job stamped with the same run time are not this run's.
    assert inc.daily_run(lake, dt.date(2026, 4, 22), RUN).count() == 0
