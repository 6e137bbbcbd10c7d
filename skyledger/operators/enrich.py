"""Cleaning and classification of raw hourly rows into the cleaned layer's shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from skyledger import config, schemas
from skyledger.functions import weather as W


def silver_enrich(raw: DataFrame, run_ts: dt.datetime | None = None, transformed_at=None,
                  offset_hours: float = config.REPORT_OFFSET_HOURS) -> DataFrame:
    """Round readings, cast the weather code, add comfort flags and heat, rain and wind classes.

    One output row per input row; nothing is dropped or merged.  Rounding comes
    first, so flags and classes follow the rounded readings.  ``transformed_at``
    may be given as a column (for example the row's own ingestion time in a
    stream); otherwise ``run_ts`` stamps every row.  A narrow projection: no
    shuffle, one code-generated stage.  ``offset_hours`` sets the reporting
    day's fixed offset from UTC (UTC+8 by default).
    """
    stamp = transformed_at if transformed_at is not None else W.ts_literal(run_ts)
    rounded = {v: W.hundredth(v) for v in config.ROUNDED_VARIABLES}
    rounded["weather_code"] = W.truncated_code("weather_code")
    step = raw.withColumns(rounded)
    step = step.withColumns(
        {
            "transformed_at": stamp,
            "feels_hotter": W.feels_hotter("apparent_temperature", "temperature_2m"),
            "heat_category": W.heat_category("temperature_2m"),
            "rain_category": W.rain_category("precipitation"),
            "wind_category": W.wind_category("wind_speed_10m"),
            "is_extreme_weather": W.is_extreme("weather_code"),
            "day": W.offset_day("date", offset_hours),
        }
    )
    return step.select(*schemas.column_names(schemas.WEATHER_CLEANED))
