"""Column expressions for cleaning, classifying and dating hourly readings.

Every function returns a ``Column`` built from Spark's own functions, so the
work runs in the JVM and fuses into the surrounding stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger import config


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """A reading with NaN turned into null; every later rule then treats both alike."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def hundredth(c) -> Column:
    """Nearest hundredth of the double value, halves to even: rint(x * 100) / 100."""
    return F.rint(clean(c) * 100) / 100


def hundredths_count(c) -> Column:
    """A reading as a whole number of hundredths, so sums and means are exact."""
    return F.rint(clean(c) * 100).cast("long")


def truncated_code(c) -> Column:
    """Weather code truncated toward zero to int; null for null, NaN or out-of-range values."""
    return clean(c).try_cast("int")


def offset_day(ts, offset_hours: float = config.REPORT_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed offset from UTC, independent of the session zone."""
    seconds = F.unix_micros(col_of(ts)) / F.lit(1_000_000) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def report_day(ts) -> Column:
    """Reporting day of an instant: its calendar date at UTC+8."""
    return offset_day(ts, config.REPORT_OFFSET_HOURS)


def utc_day(ts) -> Column:
    return offset_day(ts, 0)


def offset_hour(ts, offset_hours: float = config.REPORT_OFFSET_HOURS) -> Column:
    """Hour of day (0-23) of an instant at a fixed offset from UTC."""
    seconds = F.floor(F.unix_micros(col_of(ts)) / F.lit(1_000_000)) + F.lit(int(offset_hours * 3600))
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


def day_start(day, offset_hours: float = 0) -> Column:
    """The instant of 00:00 of a date at a fixed offset from UTC."""
    seconds = F.unix_date(col_of(day)).cast("long") * 86400 - F.lit(int(offset_hours * 3600))
    return F.timestamp_seconds(seconds)


def local_midnight(day) -> Column:
    """00:00 at UTC+8 of a date (16:00 UTC the day before): the stamp of backfilled batches."""
    return day_start(day, config.REPORT_OFFSET_HOURS)


def on_report_days(ts, days: set[dt.date]) -> Column:
    """Does an instant fall on one of the listed reporting days?

    Stated as ranges of the instant, one for each run of consecutive days, which Parquet's
    statistics can serve.
    """
    start = lambda day: ts_literal(
        dt.datetime.combine(day, dt.time(), dt.timezone.utc) - dt.timedelta(hours=config.REPORT_OFFSET_HOURS)
    )
    day, hit = dt.timedelta(days=1), F.lit(False)
    for first in sorted(d for d in days if d - day not in days):
        after = first + day
        while after in days:
            after += day
        hit = hit | ((col_of(ts) >= start(first)) & (col_of(ts) < start(after)))
    return hit


def month_start(day) -> Column:
    return F.trunc(col_of(day), "month")


def ts_literal(ts: dt.datetime) -> Column:
    """A timezone-aware instant as a timestamp literal, whatever the session zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def _classify(value: Column, classes, top: str) -> Column:
    expr = None
    for bound, label in classes:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def heat_category(temperature, classes=config.HEAT_CLASSES) -> Column:
    """Cold, Cool, Warm, Hot or Extreme; a missing reading falls through to Extreme."""
    return _classify(col_of(temperature), classes, config.HEAT_TOP)


def rain_category(precipitation, classes=config.RAIN_CLASSES) -> Column:
    """None at exactly zero, then Light (negatives too), Moderate, Heavy; missing gives Heavy."""
    p = col_of(precipitation)
    expr = F.when(p == 0, config.RAIN_ZERO)
    for bound, label in classes:
        expr = expr.when(p < F.lit(bound), label)
    return expr.otherwise(config.RAIN_TOP)


def wind_category(speed, classes=config.WIND_CLASSES) -> Column:
    """Calm, Breezy, Windy or Storm; a missing reading falls through to Storm."""
    return _classify(col_of(speed), classes, config.WIND_TOP)


def feels_hotter(apparent, temperature) -> Column:
    """Apparent temperature more than the margin above the actual one; false when either is missing."""
    a, t = col_of(apparent), col_of(temperature)
    return F.coalesce(a > t + F.lit(config.FEELS_HOTTER_MARGIN), F.lit(False))


def is_extreme(code_int, codes=config.EXTREME_CODES) -> Column:
    return F.coalesce(col_of(code_int).isin(codes), F.lit(False))


def degree_sector(direction) -> Column:
    """Eight 45-degree compass sectors centred on N, NE, E, SE, S, SW, W and NW."""
    d = F.pmod(col_of(direction), F.lit(360.0))
    idx = F.floor(F.pmod(d + F.lit(22.5), F.lit(360.0)) / 45).cast("int")
    names = F.array(*[F.lit(s) for s in ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]])
    return F.element_at(names, idx + 1)


def newest_first_order(ts, *row_cols) -> Column:
    """A single ordering value: the instant first, then a hash of the row to break ties.

    ``max_by(value, order)`` for every column with this order picks all values
    from the same row (equal orders mean identical rows), and because the order
    is a plain decimal the aggregate stays a hash aggregate; a struct-valued
    ``max_by`` would force a sort-based aggregate over every input row.
    """
    big = "decimal(38,0)"
    micros = F.unix_micros(col_of(ts)).cast(big)
    half_range = F.lit(str(2**63)).cast(big)
    scale = F.lit(str(10**20)).cast(big)
    tie = (F.xxhash64(*[col_of(c) for c in row_cols]).cast(big) + half_range).cast(big)
    return (micros * scale + tie).cast(big)
