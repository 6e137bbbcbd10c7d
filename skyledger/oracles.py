"""DuckDB statements stating what each query returns, for testing the Spark plans.

Each statement reads views named after the tables and fills in the same
default parameters as the functions in ``skyledger.queries``.  The SQL texts
live beside the code they describe; here they are composed, for example the
daily summaries of raw rows are the rollup statement over the enrichment one.
"""

from __future__ import annotations

import datetime as dt

from skyledger.sqltext import DEFAULT_RUN_TS, load

OPS = "skyledger.operators"
SRC = "skyledger.sources"
PLANS = "skyledger.plans"

FIRST_THREE_CITIES = "(SELECT list(name ORDER BY location_id) FROM (SELECT * FROM locations ORDER BY location_id LIMIT 3))"
FETCH_TODAY = dt.date(2026, 4, 20)


def statements(run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, str]:
    enrich = load(OPS, "silver_enrich", run_ts=run_ts, raw="weather_raw")
    raw_rows = "SELECT ingested_at AT TIME ZONE 'UTC' AS bkey, * FROM weather_raw"
    report = load(OPS, "quality_report", checks=load(OPS, "batch_checks", rows=raw_rows, batches=raw_rows))
    latest = load(OPS, "latest_daily")
    series = load(OPS, "daily_series", latest=latest)
    status = load(SRC, "payload_status")
    exploded = load(SRC, "payload_rows", status=status)
    window = load(PLANS, "backfill_window")
    days = "[" + ", ".join(f"'{FETCH_TODAY - dt.timedelta(days=i)}'" for i in range(1, 8)) + "]"
    out = {
        "silver_enrich": enrich,
        "daily_rollup": load(OPS, "daily_rollup", run_ts=run_ts, cleaned="weather_cleaned"),
        "daily_rollup_from_raw": load(OPS, "daily_rollup", run_ts=run_ts, cleaned=f"({enrich})"),
        "quality_report": report,
        "quality_verdict": load(OPS, "quality_verdict", report=report),
        "missing_locations": load(OPS, "missing_locations"),
        "location_validation": load(OPS, "location_validation"),
        "latest_batch": load(OPS, "latest_batch"),
        "untransformed_batches": load(OPS, "untransformed_batches"),
        "layer_days": load(OPS, "layer_days"),
        "ready_days": load(OPS, "ready_days"),
        "pending_gold_days": load(OPS, "pending_gold_days"),
        "layer_lag": load(OPS, "layer_lag"),
        "ingest_batch_summary": load(OPS, "ingest_batch_summary"),
        "stale_stations": load(OPS, "stale_stations"),
        "station_coverage": load(OPS, "station_coverage"),
        "hourly_gaps": load(OPS, "hourly_gaps"),
        "late_arrivals": load(OPS, "late_arrivals"),
        "audit_failure_trend": load(OPS, "audit_failure_trend"),
        "audit_latest_status": load(OPS, "audit_latest_status"),
        "revision_spread": load(OPS, "revision_spread"),
        "first_vs_final_error": load(OPS, "first_vs_final_error"),
        "duplicate_rows_report": load(OPS, "duplicate_rows_report"),
        "quarantine_bad_rows": load(OPS, "quarantine_bad_rows"),
        "extreme_weather_episodes": load(OPS, "extreme_weather_episodes"),
        "diurnal_profile": load(OPS, "diurnal_profile"),
        "wind_rose": load(OPS, "wind_rose"),
        "category_hours_monthly": load(OPS, "category_hours_monthly"),
        "extreme_hours_cube": load(OPS, "extreme_hours_cube"),
        "temperature_median_monthly": load(OPS, "temperature_median_monthly"),
        "hourly_gap_fill": load(OPS, "hourly_gap_fill"),
        "temperature_trend": load(OPS, "temperature_trend", latest=latest),
        "precipitation_comparison": load(OPS, "precipitation_comparison", latest=latest, cities=FIRST_THREE_CITIES),
        "headline_metrics": load(OPS, "headline_metrics", latest=latest),
        "city_slice": load(OPS, "city_slice", latest=latest, cities=FIRST_THREE_CITIES,
                           first_day=dt.date(2026, 2, 1), last_day=dt.date(2026, 3, 31)),
        "monthly_city_summary": load(OPS, "monthly_city_summary", latest=latest),
        "hottest_city_per_day": load(OPS, "hottest_city_per_day", latest=latest),
        "top_wettest_days": load(OPS, "top_wettest_days", latest=latest, k=10),
        "latitude_band_daily": load(OPS, "latitude_band_daily", latest=latest),
        "rolling_7day_temperature": load(OPS, "rolling_7day_temperature", series=series),
        "day_over_day_change": load(OPS, "day_over_day_change", series=series),
        "heat_wave_spells": load(OPS, "heat_wave_spells", series=series),
        "dry_spells": load(OPS, "dry_spells", series=series),
        "temperature_trend_slope": load(OPS, "temperature_trend_slope", series=series),
        "payload_to_rows": load(SRC, "payload_to_rows", exploded=exploded),
        "payload_rejects": load(SRC, "payload_rejects", status=status),
        "fetch_requests": load(SRC, "fetch_requests", today=FETCH_TODAY, days=days),
        "unfetched_locations": load(SRC, "unfetched_locations", status=status, day=FETCH_TODAY),
        "backfill_window": window,
        "backfill_plan": load(PLANS, "backfill_plan", window=window),
    }
    out["daily_run_replay"] = load(
        OPS, "daily_run_replay",
        enriched=enrich,
        rollup=load(OPS, "daily_rollup", run_ts=run_ts, cleaned="replay_rows"),
    )
    out["silver_gold_reconcile"] = load(
        OPS, "silver_gold_reconcile", latest=latest,
        fresh=load(OPS, "daily_rollup", run_ts=run_ts, cleaned="weather_cleaned"),
    )
    pending = load(PLANS, "pending_days")
    out["ingest_payloads"] = load(SRC, "ingest_payloads", exploded=exploded)
    plan = load(PLANS, "backfill_plan", window=window)
    chosen = load(SRC, "payload_rows", status=load(SRC, "chosen_payloads", status=status))
    summary_rows = (
        f"SELECT {{'request_id': p.request_id, 'day': p.day}} AS bkey, r.* FROM ({plan}) p "
        f"JOIN weather_raw r ON r.batch_day = p.day WHERE p.mode = 'rebuild' "
        f"UNION ALL SELECT {{'request_id': p.request_id, 'day': p.day}} AS bkey, NULL AS ingested_at, c.city, "
        f"c.date, c.temperature_2m, c.relative_humidity_2m, c.apparent_temperature, c.precipitation_probability, "
        f"c.precipitation, c.rain, c.wind_speed_10m, c.wind_direction_10m, c.wind_gusts_10m, c.weather_code, "
        f"c.visibility, c.uv_index, c.cloud_cover, c.batch_day FROM ({plan}) p "
        f"JOIN ({chosen}) c ON c.batch_day = p.day WHERE p.mode <> 'rebuild'"
    )
    summary_batches = f"SELECT {{'request_id': request_id, 'day': day}} AS bkey FROM ({plan})"
    out["backfill_summary"] = load(
        PLANS, "backfill_summary", plan=plan,
        checks=load(OPS, "batch_checks", rows=summary_rows, batches=summary_batches),
    )
    out["transform_batches"] = load(
        OPS, "silver_enrich", run_ts=run_ts,
        raw="(SELECT * FROM weather_raw WHERE ingested_at NOT IN (SELECT ingested_at FROM weather_cleaned))",
    )
    out["gold_refresh"] = load(
        PLANS, "gold_refresh", pending=pending,
        rollup=out["daily_rollup"],
    )
    out["quality_audit"] = load(PLANS, "quality_audit", run_ts=run_ts, report=report)
    upsert_days = ("SELECT CAST(max(day) - d AS DATE) FROM weather_daily, "
                   "(SELECT unnest([0, 1, 2, -1]) AS d) GROUP BY d")
    out["gold_upsert_days"] = load(
        PLANS, "gold_upsert_days", days=upsert_days,
        rollup=out["daily_rollup"],
    )
    run_day = "(SELECT max(batch_day) FROM payloads)"
    daily_run = load(
        PLANS, "daily_run",
        ingest=out["ingest_payloads"],
        enrich=load(OPS, "silver_enrich", run_ts=run_ts,
                    raw="(SELECT * FROM raw_now WHERE ingested_at NOT IN (SELECT ingested_at FROM cleaned_old))"),
        rollup=load(OPS, "daily_rollup", run_ts=run_ts, cleaned="cleaned_now"),
    ).replace("DATE ':day'", run_day)
    out["daily_run"] = daily_run
    chosen_rows = load(SRC, "payload_rows", status=load(SRC, "chosen_payloads", status=status))
    for name, modes, keep_held, replace in [
        ("backfill_missing", "'missing'", "false", "false"),
        ("backfill_force", "'force', 'missing'", "true", "true"),
    ]:
        request = load(PLANS, "backfill_request", plan=plan, status=status, modes=modes, need_payloads="true")
        out[name] = load(
            PLANS, "backfill_land", window=window, request=request, keep_held=keep_held, chosen=chosen_rows,
            replace_cleaned=replace,
            enrich=load(OPS, "silver_enrich", run_ts=run_ts, raw="new_raw"),
            rollup=load(OPS, "daily_rollup", run_ts=run_ts, cleaned="cleaned_now"),
        )
    rebuild_request = load(PLANS, "backfill_request", plan=plan, status=status, modes="'rebuild'",
                           need_payloads="false")
    out["rebuild_from_bronze"] = load(
        PLANS, "rebuild_from_bronze", window=window, request=rebuild_request,
        enrich=load(OPS, "silver_enrich", run_ts=run_ts, raw="weather_raw"),
    )
    out["resume_interrupted_run"] = daily_run
    streams = "skyledger.streaming"
    out["streaming_ingest_payloads"] = load(streams, "streaming_ingest_payloads", exploded=exploded)
    out["streaming_daily_rollup"] = load(streams, "streaming_daily_rollup", rollup=out["daily_rollup_from_raw"])
    out["streaming_quality_monitor"] = report
    out["streaming_extreme_alerts"] = load(streams, "streaming_extreme_alerts")
    for stage, name in [
        ("row_count", "row_count_check"),
        ("null_check", "null_check"),
        ("temperature_range", "temperature_range_check"),
        ("city_completeness", "city_completeness_check"),
        ("duplicate_check", "duplicate_check"),
    ]:
        out[name] = load(OPS, "single_check", report=report, stage=stage)
    return out
