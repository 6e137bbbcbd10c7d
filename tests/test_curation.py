import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from skyledger import queries as Q
from skyledger.operators.revisions import current_observations, quarantine_bad_rows
from skyledger.plans import curation, incremental
from skyledger.plans.lake import Lake
from skyledger.sources.payloads import payload_rejects

UTC = dt.timezone.utc


def rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_quarantine_split_writes_both_tables(spark, odd, scratch):
    lake = Lake.seed(spark, odd, os.path.join(scratch, "lake"))
    bad = curation.split_quarantine(lake, dt.datetime(2026, 5, 1, tzinfo=UTC))
    tagged = quarantine_bad_rows(lake.read("weather_raw"), lake.read("locations"))
    assert rows(bad) == rows(tagged.where(F.col("reason").isNotNull()))
    accepted = lake.read("weather_accepted")
    assert rows(accepted) == rows(tagged.where(F.col("reason").isNull()).drop("reason"))
    again = curation.split_quarantine(lake, dt.datetime(2026, 5, 2, tzinfo=UTC))
    assert again.count() == 0


def test_current_state_merges_batches_in_two_runs(spark, sf01, scratch):
    lake = Lake.seed(spark, os.path.join(sf01), os.path.join(scratch, "lake"))
    raw = lake.read("weather_raw")
    cut = dt.date(2026, 3, 1)
    early = Lake.seed(spark, sf01, os.path.join(scratch, "early"), tables=["locations"])
    raw.where(F.col("batch_day") < cut).write.partitionBy("batch_day").parquet(early.path("weather_raw"))
    curation.merge_current_observations(early, dt.datetime(2026, 5, 1, tzinfo=UTC))
    raw.where(F.col("batch_day") >= cut).write.mode("append").partitionBy("batch_day").parquet(
        early.path("weather_raw"))
    state = curation.merge_current_observations(early, dt.datetime(2026, 5, 2, tzinfo=UTC))
    expected = current_observations(raw)
    assert state.count() == expected.count()
    joined = state.join(expected, ["city", "date"])
    assert joined.where((state["ingested_at"] != expected["ingested_at"])
                        | (state["versions"] != expected["versions"])).count() == 0
    again = curation.merge_current_observations(early, dt.datetime(2026, 5, 3, tzinfo=UTC))
    assert rows(again.select("city", "date", "versions")) == rows(state.select("city", "date", "versions"))


def test_merge_stopped_after_its_write_counts_versions_once(spark, odd, scratch, monkeypatch):
    def stop(*_):
        raise InterruptedError

    whole = Lake.seed(spark, odd, os.path.join(scratch, "whole"), tables=["weather_raw"])
    expected = rows(curation.merge_current_observations(whole, dt.datetime(2026, 5, 1, tzinfo=UTC)))
    stopped = Lake.seed(spark, odd, os.path.join(scratch, "stopped"), tables=["weather_raw"])
    with monkeypatch.context() as m:
        m.setattr(Lake, "mark_done", stop)
        with pytest.raises(InterruptedError):
            curation.merge_current_observations(stopped, dt.datetime(2026, 5, 1, tzinfo=UTC))
    assert rows(curation.merge_current_observations(stopped, dt.datetime(2026, 5, 2, tzinfo=UTC))) == expected


def test_ingest_lists_rejected_payloads(spark, odd, scratch):
    lake = Lake.seed(spark, odd, os.path.join(scratch, "lake"), tables=["locations", "payloads"])
    assert incremental.ingest_payloads(lake, dt.datetime(2026, 5, 1, tzinfo=UTC)).count() > 0
    dated = lake.read("payloads").where(F.col("batch_day").isNotNull())
    expected = rows(payload_rejects(dated, lake.read("locations")))
    assert expected
    assert rows(lake.read("payload_rejects").select("payload_id", "location_id", "batch_day", "reason", "expected_steps")) == expected
