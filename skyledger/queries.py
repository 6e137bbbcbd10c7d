"""Ready-made queries over a folder of tables, each a function of (spark, root).

``root`` is any folder holding the tables as ``{name}.parquet`` (see
``skyledger.sources.tables``).  Each function reads what it needs with the
declared schemas and returns a lazy DataFrame; parameters default to the
values a scheduled run would use and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import events, hourly, layers, neighbours, quality, reports, revisions
from skyledger.operators.enrich import silver_enrich
from skyledger.operators.rollup import daily_rollup, daily_rollup_in_zone
from skyledger.plans import backfill as backfill_plans
from skyledger.plans import incremental as inc
from skyledger.plans import curation, gaps, queue, repair, replay
from skyledger.plans.lake import Lake
from skyledger.session import apply_job_conf, checkpoint_root
from skyledger.sources import calls
from skyledger.sources import payloads as P
from skyledger.sources.tables import read_table
from skyledger.sqltext import DEFAULT_RUN_TS


#: Run time of the repair and reporting jobs that follow the scheduled runs.
REPAIR_RUN_TS = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, root, name)


# Cleaning and daily summaries


def silver_enrich_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return silver_enrich(_t(spark, root, "weather_raw"), run_ts)


def daily_rollup_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return daily_rollup(_t(spark, root, "weather_cleaned"), run_ts)


def daily_rollup_from_raw_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return daily_rollup(silver_enrich(_t(spark, root, "weather_raw"), run_ts), run_ts)


def daily_rollup_in_zone_query(spark, root, zone: str = "America/New_York", run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    return daily_rollup_in_zone(_t(spark, root, "weather_cleaned"), run_ts, zone)


def daily_summary_as_of_query(spark, root, as_of: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return revisions.daily_summary_as_of(_t(spark, root, "weather_raw"), as_of)


def neighbour_temperature_check_query(spark, root) -> DataFrame:
    return neighbours.neighbour_temperature_check(_t(spark, root, "locations"), _t(spark, root, "weather_daily"))


# Quality checks


def row_count_check_query(spark, root) -> DataFrame:
    return quality.row_count_check(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))


def null_check_query(spark, root) -> DataFrame:
    return quality.null_check(_t(spark, root, "weather_raw"))


def temperature_range_check_query(spark, root) -> DataFrame:
    return quality.temperature_range_check(_t(spark, root, "weather_raw"))


def city_completeness_check_query(spark, root) -> DataFrame:
    return quality.city_completeness_check(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))


def duplicate_check_query(spark, root) -> DataFrame:
    return quality.duplicate_check(_t(spark, root, "weather_raw"))


def quality_report_query(spark, root) -> DataFrame:
    return quality.quality_report(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))


def quality_verdict_query(spark, root) -> DataFrame:
    report = quality.quality_report(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))
    return quality.quality_verdict(report).select("ingested_at", "batch_day", "passed", "total", "healthy")


def missing_locations_query(spark, root) -> DataFrame:
    return quality.missing_locations(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))


def location_validation_query(spark, root) -> DataFrame:
    return quality.location_validation(_t(spark, root, "locations"))


# Layer bookkeeping


def latest_batch_query(spark, root) -> DataFrame:
    return layers.latest_batch(_t(spark, root, "weather_raw"))


def untransformed_batches_query(spark, root) -> DataFrame:
    return layers.untransformed_batches(_t(spark, root, "weather_raw"), _t(spark, root, "weather_cleaned"))


def layer_days_query(spark, root) -> DataFrame:
    return layers.layer_days(
        _t(spark, root, "weather_raw"), _t(spark, root, "weather_cleaned"), _t(spark, root, "weather_daily")
    )


def ready_days_query(spark, root, gate=None) -> DataFrame:
    return layers.ready_days(_t(spark, root, "weather_cleaned"), _t(spark, root, "locations"), gate)


def pending_gold_days_query(spark, root, gate=None) -> DataFrame:
    return layers.pending_gold_days(
        _t(spark, root, "weather_cleaned"), _t(spark, root, "weather_daily"), _t(spark, root, "locations"), gate
    )


def layer_lag_query(spark, root) -> DataFrame:
    return layers.layer_lag(
        _t(spark, root, "weather_raw"), _t(spark, root, "weather_cleaned"), _t(spark, root, "weather_daily")
    )


def ingest_batch_summary_query(spark, root) -> DataFrame:
    return layers.ingest_batch_summary(_t(spark, root, "weather_raw"))


def stale_stations_query(spark, root, days: int = 3) -> DataFrame:
    return layers.stale_stations(_t(spark, root, "locations"), _t(spark, root, "weather_raw"), days)


def station_coverage_query(spark, root) -> DataFrame:
    return layers.station_coverage(_t(spark, root, "locations"), _t(spark, root, "weather_raw"))


def hourly_gaps_query(spark, root) -> DataFrame:
    return layers.hourly_gaps(_t(spark, root, "weather_raw"))


def late_arrivals_query(spark, root, threshold_hours: float = 48.0) -> DataFrame:
    return layers.late_arrivals(_t(spark, root, "weather_raw"), threshold_hours)


def audit_latest_status_query(spark, root) -> DataFrame:
    return layers.audit_latest_status(_t(spark, root, "run_audit"))


def audit_failure_trend_query(spark, root) -> DataFrame:
    return layers.audit_failure_trend(_t(spark, root, "run_audit"))


# Revisions and repeats


def current_observations_query(spark, root) -> DataFrame:
    return revisions.current_observations(_t(spark, root, "weather_raw"))


def revision_spread_query(spark, root) -> DataFrame:
    return revisions.revision_spread(_t(spark, root, "weather_raw"))


def first_vs_final_error_query(spark, root) -> DataFrame:
    return revisions.first_vs_final_error(_t(spark, root, "weather_raw"))


def duplicate_rows_report_query(spark, root) -> DataFrame:
    return revisions.duplicate_rows_report(_t(spark, root, "weather_raw"))


def quarantine_bad_rows_query(spark, root) -> DataFrame:
    return revisions.quarantine_bad_rows(_t(spark, root, "weather_raw"), _t(spark, root, "locations"))


# Hourly analytics


def extreme_weather_episodes_query(spark, root) -> DataFrame:
    return hourly.extreme_weather_episodes(_t(spark, root, "weather_cleaned"))


def diurnal_profile_query(spark, root) -> DataFrame:
    return hourly.diurnal_profile(_t(spark, root, "weather_cleaned"))


def wind_rose_query(spark, root) -> DataFrame:
    return hourly.wind_rose(_t(spark, root, "weather_cleaned"))


def category_hours_monthly_query(spark, root) -> DataFrame:
    return hourly.category_hours_monthly(_t(spark, root, "weather_cleaned"))


def extreme_hours_cube_query(spark, root) -> DataFrame:
    return hourly.extreme_hours_cube(_t(spark, root, "weather_cleaned"))


def temperature_median_monthly_query(spark, root) -> DataFrame:
    return hourly.temperature_median_monthly(_t(spark, root, "weather_cleaned"))


def temperature_percentiles_approx_query(spark, root) -> DataFrame:
    return hourly.temperature_percentiles_approx(_t(spark, root, "weather_cleaned"))


def distinct_stations_approx_query(spark, root) -> DataFrame:
    return hourly.distinct_stations_approx(_t(spark, root, "weather_raw"))


def hourly_gap_fill_query(spark, root, max_gap_hours: int = 6) -> DataFrame:
    return hourly.hourly_gap_fill(_t(spark, root, "weather_cleaned"), max_gap_hours)


def temperature_anomaly_model_query(spark, root) -> DataFrame:
    return hourly.temperature_anomaly_model(_t(spark, root, "weather_cleaned"), _t(spark, root, "locations"))


# Daily-layer reports

def silver_gold_reconcile_query(spark, root) -> DataFrame:
    return reports.silver_gold_reconcile(_t(spark, root, "weather_cleaned"), _t(spark, root, "weather_daily"))


def temperature_trend_query(spark, root) -> DataFrame:
    return reports.temperature_trend(_t(spark, root, "weather_daily"))


def precipitation_comparison_query(spark, root, cities: list[str] | None = None) -> DataFrame:
    daily = _t(spark, root, "weather_daily")
    if cities is None:
        cities = [r["name"] for r in _t(spark, root, "locations").select("name").orderBy("location_id").take(3)]
    return reports.precipitation_comparison(daily, cities)


def headline_metrics_query(spark, root, cities=None, first_day=None, last_day=None) -> DataFrame:
    return reports.headline_metrics(_t(spark, root, "weather_daily"), cities, first_day, last_day)


def city_slice_query(spark, root, cities: list[str] | None = None, first_day: dt.date = dt.date(2026, 2, 1),
                     last_day: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    if cities is None:
        cities = [r["name"] for r in _t(spark, root, "locations").select("name").orderBy("location_id").take(3)]
    return reports.city_slice(_t(spark, root, "weather_daily"), cities, first_day, last_day)


def monthly_city_summary_query(spark, root) -> DataFrame:
    return reports.monthly_city_summary(_t(spark, root, "weather_daily"))


def hottest_city_per_day_query(spark, root) -> DataFrame:
    return reports.hottest_city_per_day(_t(spark, root, "weather_daily"))


def top_wettest_days_query(spark, root, k: int = 10) -> DataFrame:
    return reports.top_wettest_days(_t(spark, root, "weather_daily"), k)


def latitude_band_daily_query(spark, root) -> DataFrame:
    return reports.latitude_band_daily(_t(spark, root, "weather_daily"), _t(spark, root, "locations"))


def rolling_7day_temperature_query(spark, root) -> DataFrame:
    return reports.rolling_7day_temperature(_t(spark, root, "weather_daily"))


def day_over_day_change_query(spark, root) -> DataFrame:
    return reports.day_over_day_change(_t(spark, root, "weather_daily"))


def heat_wave_spells_query(spark, root) -> DataFrame:
    return reports.heat_wave_spells(_t(spark, root, "weather_daily"))


def dry_spells_query(spark, root) -> DataFrame:
    return reports.dry_spells(_t(spark, root, "weather_daily"))


def temperature_trend_slope_query(spark, root) -> DataFrame:
    return reports.temperature_trend_slope(_t(spark, root, "weather_daily"))


# Landed payloads


def payload_to_rows_query(spark, root) -> DataFrame:
    return P.payload_to_rows(_t(spark, root, "payloads"), _t(spark, root, "locations"))


def payload_rejects_query(spark, root) -> DataFrame:
    return P.payload_rejects(_t(spark, root, "payloads"), _t(spark, root, "locations"))


def fetch_requests_query(spark, root, days: list[dt.date] | None = None, today: dt.date = dt.date(2026, 4, 20)):
    days = days or [today - dt.timedelta(days=i) for i in range(1, 8)]
    return P.fetch_requests(_t(spark, root, "locations"), days, today)


def unfetched_locations_query(spark, root, day: dt.date = dt.date(2026, 4, 20)) -> DataFrame:
    return P.unfetched_locations(_t(spark, root, "locations"), _t(spark, root, "payloads"), day)


# Backfill planning


def backfill_window_query(spark, root) -> DataFrame:
    return backfill_plans.backfill_window(_t(spark, root, "backfill_requests"))


def backfill_plan_query(spark, root) -> DataFrame:
    return backfill_plans.backfill_plan(
        _t(spark, root, "backfill_requests"), _t(spark, root, "weather_raw"), _t(spark, root, "weather_daily")
    )


def backfill_summary_query(spark, root) -> DataFrame:
    return backfill_plans.backfill_summary(
        _t(spark, root, "backfill_requests"), _t(spark, root, "payloads"), _t(spark, root, "locations"),
        _t(spark, root, "weather_raw"), _t(spark, root, "weather_daily"),
    )


def daily_run_replay_query(spark, root, gate=None) -> DataFrame:
    return replay.daily_run_replay(_t(spark, root, "weather_raw"), _t(spark, root, "locations"), gate)


# Jobs that write.  Each runs on a fresh lake seeded from ``root`` inside the
# session's shared checkpoint folder, so the source tables are never changed.


def fresh_lake(spark, root, tables: list[str] | None = None) -> Lake:
    apply_job_conf(spark)
    base = checkpoint_root(spark)
    return Lake.seed(spark, root, f"{base}/lakes/{uuid.uuid4().hex}", tables)


def fetch_payloads_replay_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    """Fetch from the recorded service, land every answer once and ingest what was landed."""
    lake = fresh_lake(spark, root, ["locations", "weather_raw", "service_responses"])
    recorded = calls.recorded_calls(lake.read("service_responses"))
    return calls.land_calls(lake, recorded, calls.recorded_answers, run_ts)


def current_observations_state_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    """Merge the newer half of the raw batches, then the older, then run once more with nothing left to merge."""
    lake = fresh_lake(spark, root, ["weather_raw"])
    middle = lake.read("weather_raw").select(F.percentile_approx(F.unix_date("batch_day"), 0.5)).first()[0]
    curation.merge_current_observations(lake, run_ts, F.unix_date("batch_day") >= (middle or 0))
    curation.merge_current_observations(lake, run_ts)
    return curation.merge_current_observations(lake, run_ts)


def quarantine_tables_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    """Split the raw rows into the accepted and the quarantined table; returns both as written."""
    lake = fresh_lake(spark, root, ["weather_raw", "locations"])
    curation.split_quarantine(lake, run_ts)
    return curation.curated_rows(lake)


def consolidated_readings_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    return curation.merge_consolidated_readings(fresh_lake(spark, root, ["weather_raw"]), run_ts)


def backfill_queue_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    return queue.work_off_requests(fresh_lake(spark, root), run_ts)


def backfill_station_gaps_query(spark, root, run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    """Fetch absent station-days from the recorded service and fill them in."""
    lake = fresh_lake(spark, root, ["locations", "weather_raw", "weather_cleaned", "weather_daily", "run_audit", "service_responses"])
    recorded = calls.recorded_calls(lake.read("service_responses"))
    return gaps.fill_station_gaps(lake, recorded, calls.recorded_answers, run_ts)


def regional_extreme_events_query(spark, root, radius_km: float = 200.0) -> DataFrame:
    apply_job_conf(spark)
    return events.regional_extreme_events(_t(spark, root, "weather_cleaned"), _t(spark, root, "locations"), radius_km)


def rebuild_and_check_query(spark, root, first: dt.date | None = None, last: dt.date | None = None,
                            run_ts: dt.datetime = REPAIR_RUN_TS) -> DataFrame:
    return repair.rebuild_and_check(fresh_lake(spark, root), run_ts, first, last)


def ingest_payloads_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return inc.ingest_payloads(fresh_lake(spark, root), run_ts)


def transform_batches_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return inc.transform_batches(fresh_lake(spark, root), run_ts)


def gold_refresh_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS, gate=None) -> DataFrame:
    return inc.gold_refresh(fresh_lake(spark, root), run_ts, gate)


def quality_audit_query(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return inc.quality_audit(fresh_lake(spark, root), run_ts)


def newest_payload_day(spark, root):
    return _t(spark, root, "payloads").select(F.max("batch_day")).first()[0]


def daily_run_query(spark, root, day: dt.date | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    day = day or newest_payload_day(spark, root)
    return inc.daily_run(fresh_lake(spark, root), day, run_ts)


def gold_upsert_days_query(spark, root, days: list[dt.date] | None = None,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    if days is None:
        newest = _t(spark, root, "weather_daily").select(F.max("day")).first()[0]
        days = [newest - dt.timedelta(days=i) for i in range(3)] + [newest + dt.timedelta(days=1)]
    return inc.gold_upsert_days(fresh_lake(spark, root), days, run_ts)


def pick_request(spark, root, modes: list[str], need_payloads: bool) -> int | None:
    """The valid request of the given modes whose window overlaps the most usable days (ties: lowest id)."""
    plan = backfill_plans.backfill_plan(
        _t(spark, root, "backfill_requests"), _t(spark, root, "weather_raw"), _t(spark, root, "weather_daily")
    ).where(F.col("mode").isin(modes))
    if need_payloads:
        valid = P.valid_payloads(_t(spark, root, "payloads"), _t(spark, root, "locations"))
        plan = plan.join(valid.select(F.col("batch_day").alias("day")).distinct(), "day", "left_semi")
    best = plan.groupBy("request_id").count().orderBy(F.col("count").desc(), "request_id").first()
    return best["request_id"] if best else None


def backfill_missing_query(spark, root, request_id: int | None = None,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    request_id = request_id if request_id is not None else pick_request(spark, root, ["missing"], True)
    return repair.backfill_missing(fresh_lake(spark, root), request_id, run_ts)


def backfill_force_query(spark, root, request_id: int | None = None,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    if request_id is None:
        request_id = pick_request(spark, root, ["force", "missing"], True)
    return repair.backfill_force(fresh_lake(spark, root), request_id, run_ts)


def rebuild_from_bronze_query(spark, root, request_id: int | None = None,
                              run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    request_id = request_id if request_id is not None else pick_request(spark, root, ["rebuild"], False)
    return repair.rebuild_from_bronze(fresh_lake(spark, root), request_id, run_ts)


# Streams, run until the landed input is consumed.  Output and checkpoints go
# to a new folder under the session's shared checkpoint folder.


def _stream_dirs(spark) -> tuple[str, str]:
    base = f"{checkpoint_root(spark)}/streams/{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoints"
