"""The five data checks on raw batches, run for any number of batches in one job.

A batch is identified by one or more key columns (normally ``ingested_at``).
The counting checks share one scan: rows are first reduced per (batch, city,
date) and then per batch, two partially aggregated shuffles whatever the number
of batches.  The completeness check adds a two-column scan of (batch, city).  Results are rows, never exceptions: a failed check does not
stop anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import config
from skyledger.functions import weather as W

_NUMERIC_NULL_COLUMNS = [c for c in config.NULL_CHECK_COLUMNS if c not in ("city", "date")]


def per_station_hour(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Rows reduced per (batch, city, date): the one scan every check starts from."""
    return raw.groupBy(*keys, "city", "date").agg(
        F.count("*").alias("n"),
        F.max("batch_day").alias("batch_day"),
        *[F.count_if(W.clean(c).isNull()).alias(f"null_{c}") for c in _NUMERIC_NULL_COLUMNS],
        F.count_if(
            (W.clean("temperature_2m") < F.lit(config.TEMPERATURE_MIN))
            | (W.clean("temperature_2m") > F.lit(config.TEMPERATURE_MAX))
        ).alias("out_of_range"),
    )


def batch_profile(per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch: size, greatest batch_day, missing values per key column, out-of-range and distinct (city, date)."""
    return per_key.groupBy(*keys).agg(
        F.sum("n").alias("rows_checked"),
        F.max("batch_day").alias("batch_day"),
        F.count("*").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("city").isNull(), F.col("n"))), F.lit(0)).alias("null_city"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("n"))), F.lit(0)).alias("null_date"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in _NUMERIC_NULL_COLUMNS],
        F.sum("out_of_range").alias("out_of_range"),
    )


def _listed_names(locations: DataFrame) -> DataFrame:
    return locations.select("name").where(F.col("name").isNotNull()).distinct()


def present_names(raw: DataFrame, locations: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch, how many listed location names it has as city, and which."""
    return (
        raw.select(*keys, F.col("city").alias("name"))
        .distinct()
        .join(_listed_names(locations), "name", "left_semi")
        .groupBy(*keys)
        .agg(F.count("*").alias("present_count"), F.collect_list("name").alias("present"))
    )


def absent_names(locations: DataFrame, present: Column) -> Column:
    """The listed location names that are not in ``present``, sorted.

    The sorted catalog is handed to every task as one value, no longer than the list of a
    batch without any listed station.  So the lists of absent names, which together grow with batches
    times stations, are formed where they are used and are neither shuffled nor sorted.
    """
    catalog = _listed_names(locations).select(F.array_sort(F.collect_list("name"))).scalar()
    none = F.array().cast("array<string>")
    return F.array_except(catalog, F.coalesce(present, none))


def missing_names(raw: DataFrame, locations: DataFrame, keys: list[str]) -> DataFrame:
    """(batch keys..., name) for every distinct location name that no row of the batch has as city."""
    batches = raw.select(*keys).distinct().join(present_names(raw, locations, keys), keys, "left")
    return batches.select(*keys, F.explode(absent_names(locations, F.col("present"))).alias("name"))


def _status(issues: Column) -> Column:
    return F.when(issues == 0, "PASS").otherwise("FAIL")


def _quoted_set(values: Column) -> Column:
    return F.concat(F.lit("{'"), F.array_join(values, "', '"), F.lit("'}"))


def check_results(raw: DataFrame, locations: DataFrame, keys: list[str] | None = None,
                  batches: DataFrame | None = None) -> DataFrame:
    """One wide row per batch holding all five checks' issues and messages."""
    keys = keys or ["ingested_at"]
    per_key = per_station_hour(raw, keys)
    profile = batch_profile(per_key, keys)
    if batches is not None:
        profile = batches.select(*keys).distinct().join(profile, keys, "left")
    expected_rows = locations.select(F.count("*") * config.HOURS_PER_DAY).scalar()
    # A separate two-column scan: cheaper than sharing the wide per-key aggregate.
    rows = profile.join(present_names(raw, locations, keys), keys, "left")
    listed = _listed_names(locations).select(F.count("*")).scalar()
    n = F.coalesce(F.col("rows_checked"), F.lit(0)).cast("long")

    null_cols = {c: F.coalesce(F.col(f"null_{c}"), F.lit(0)) for c in config.NULL_CHECK_COLUMNS}
    null_entries = [F.when(v > 0, F.format_string(f"'{c}': %d", v)) for c, v in null_cols.items()]
    null_issues = sum((F.when(v > 0, 1).otherwise(0) for v in null_cols.values()), F.lit(0)).cast("long")
    out_of_range = F.coalesce(F.col("out_of_range"), F.lit(0)).cast("long")
    missing_count = (listed - F.coalesce(F.col("present_count"), F.lit(0))).cast("long")
    dupes = (n - F.coalesce(F.col("distinct_keys"), F.lit(0))).cast("long")
    row_issue = F.when(n == expected_rows, 0).otherwise(1).cast("long")

    return rows.select(
        *keys,
        "batch_day",
        n.alias("rows_checked"),
        row_issue.alias("row_count_issues"),
        F.format_string("Expected %d rows, got %d", expected_rows, n).alias("row_count_details"),
        null_issues.alias("null_check_issues"),
        F.when(null_issues == 0, "No nulls found")
        .otherwise(F.concat(F.lit("Nulls found: {"), F.concat_ws(", ", *null_entries), F.lit("}")))
        .alias("null_check_details"),
        out_of_range.alias("temperature_range_issues"),
        F.when(out_of_range == 0, "All temperatures in range")
        .otherwise(F.format_string("%d rows outside -50 to 60°C", out_of_range))
        .alias("temperature_range_details"),
        missing_count.alias("city_completeness_issues"),
        F.when(missing_count == 0, "All cities present")
        .otherwise(F.concat(F.lit("Missing cities: "), _quoted_set(absent_names(locations, F.col("present")))))
        .alias("city_completeness_details"),
        dupes.alias("duplicate_check_issues"),
        F.when(dupes == 0, "No duplicates found")
        .otherwise(F.format_string("%d duplicate rows found", dupes))
        .alias("duplicate_check_details"),
    )


def _single_check(raw: DataFrame, locations: DataFrame | None, stage: str) -> DataFrame:
    if locations is None:
        locations = raw.sparkSession.createDataFrame([], "location_id bigint, name string")
    wide = check_results(raw, locations)
    issues = F.col(f"{stage}_issues")
    return wide.select(
        "ingested_at", "batch_day", "rows_checked", issues.alias("issues_found"),
        _status(issues).alias("status"), F.col(f"{stage}_details").alias("details"),
    )


def row_count_check(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per batch: exactly 24 rows per listed location, or one issue."""
    return _single_check(raw, locations, "row_count")


def null_check(raw: DataFrame) -> DataFrame:
    """Per batch: number of key columns holding at least one missing value (NaN counts as missing)."""
    return _single_check(raw, None, "null_check")


def temperature_range_check(raw: DataFrame) -> DataFrame:
    """Per batch: rows with a temperature below -50 or above 60; bounds and missing values pass."""
    return _single_check(raw, None, "temperature_range")


def city_completeness_check(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per batch: listed location names absent from the batch; extra cities are ignored."""
    return _single_check(raw, locations, "city_completeness")


def duplicate_check(raw: DataFrame) -> DataFrame:
    """Per batch: rows beyond the first for each (city, date), null equal to null."""
    return _single_check(raw, None, "duplicate_check")


def as_report(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Five result rows per batch, one per check, from the wide form."""
    checks = wide.withColumn("stage", F.explode(F.array(*[F.lit(stage) for stage in config.CHECK_STAGES])))

    def of_stage(part: str) -> Column:
        return F.coalesce(*[F.when(F.col("stage") == stage, F.col(f"{stage}_{part}")) for stage in config.CHECK_STAGES])

    issues = of_stage("issues")
    return checks.select(
        *keys, "batch_day", "stage", _status(issues).alias("status"), "rows_checked",
        issues.alias("issues_found"), of_stage("details").alias("details"),
    )


def quality_report(raw: DataFrame, locations: DataFrame, keys: list[str] | None = None,
                   batches: DataFrame | None = None) -> DataFrame:
    """All five checks for every batch at once: five rows per batch, none stopping the others."""
    keys = keys or ["ingested_at"]
    return as_report(check_results(raw, locations, keys, batches), keys)


def quality_verdict(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Passed, total and healthy per batch from the five check rows."""
    keys = keys or ["ingested_at"]
    return report.groupBy(*keys).agg(
        F.max("batch_day").alias("batch_day"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count("*").alias("total"),
    ).withColumn("healthy", F.col("passed") == F.col("total"))


def audit_rows(report: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Check-log rows for a report: stamped with the run time, one per check."""
    return report.select(
        W.ts_literal(run_ts).alias("run_at"), "stage", "status", "rows_checked", "issues_found", "details",
        "batch_day",
    )


def missing_locations(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per batch: listed names absent from it ('missing') and its cities that are not listed ('unexpected')."""
    missing = missing_names(raw, locations, ["ingested_at"]).select(
        "ingested_at", F.col("name").alias("city"), F.lit("missing").alias("kind")
    )
    listed = locations.select(F.col("name").alias("city")).where(F.col("city").isNotNull()).distinct()
    unexpected = (
        raw.select("ingested_at", "city").where(F.col("city").isNotNull()).distinct()
        .join(listed, "city", "left_anti")
        .select("ingested_at", "city", F.lit("unexpected").alias("kind"))
    )
    return missing.unionByName(unexpected)


def location_validation(locations: DataFrame) -> DataFrame:
    """Stations whose catalog entry would break fetching or matching, with sorted issue codes."""
    name_ids = locations.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct("location_id").alias("_ids")
    )
    checked = locations.join(name_ids, "name", "left")
    lat, lon, name = F.col("latitude"), F.col("longitude"), F.col("name")
    codes = F.array(
        F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinates")),
        F.when(lat.isNotNull() & ((lat < -90) | (lat > 90) | F.isnan(lat)), F.lit("bad_latitude")),
        F.when(lon.isNotNull() & ((lon < -180) | (lon > 180) | F.isnan(lon)), F.lit("bad_longitude")),
        F.when(name.isNotNull() & (name != F.regexp_replace(name, r"(?U)^\s+|\s+$", "")), F.lit("untrimmed_name")),
        F.when(F.col("_ids") > 1, F.lit("duplicate_name")),
        F.when(name.isNull(), F.lit("null_name")),
    )
    issues = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return (
        checked.select("location_id", "name", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )
