"""Constants shared by every layer: the hourly variables, the reporting zone and thresholds."""

from __future__ import annotations

# The 13 hourly variables, in the order the weather service returns them.
VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation_probability",
    "precipitation",
    "rain",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "weather_code",
    "visibility",
    "uv_index",
    "cloud_cover",
]

# Variables rounded to hundredths when cleaned (all but the weather code).
ROUNDED_VARIABLES = [v for v in VARIABLES if v != "weather_code"]

# Reporting days are calendar days at this fixed offset from UTC (UTC+8).
REPORT_OFFSET_HOURS = 8

# WMO weather codes that count as extreme weather.
EXTREME_CODES = [75, 76, 77, 85, 86, 95, 96, 97, 98, 99]

# Upper bounds of the heat, rain and wind classes; the last label takes the rest.
HEAT_CLASSES = [(10.0, "Cold"), (18.0, "Cool"), (25.0, "Warm"), (32.0, "Hot")]
HEAT_TOP = "Extreme"
RAIN_CLASSES = [(1.0, "Light"), (5.0, "Moderate")]
RAIN_ZERO = "None"
RAIN_TOP = "Heavy"
WIND_CLASSES = [(10.0, "Calm"), (30.0, "Breezy"), (60.0, "Windy")]
WIND_TOP = "Storm"

HEAT_LABELS = [label for _, label in HEAT_CLASSES] + [HEAT_TOP]
RAIN_LABELS = [RAIN_ZERO] + [label for _, label in RAIN_CLASSES] + [RAIN_TOP]
WIND_LABELS = [label for _, label in WIND_CLASSES] + [WIND_TOP]

# A cleaned reading is "feels hotter" when apparent exceeds actual by more than this.
FEELS_HOTTER_MARGIN = 2.0

# Plausible temperature range for the range check, bounds included.
TEMPERATURE_MIN = -50.0
TEMPERATURE_MAX = 60.0

# Hours a station is expected to report per UTC day.
HOURS_PER_DAY = 24

# A reporting day is aggregated once it holds this many cleaned rows per listed location.
READY_ROWS_PER_LOCATION = 16

# Days after which a past day is served by the archive endpoint instead of the forecast one.
ARCHIVE_AFTER_DAYS = 5

# Key columns of the null check, in report order.
NULL_CHECK_COLUMNS = [
    "city",
    "date",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "weather_code",
]

CHECK_STAGES = [
    "row_count",
    "null_check",
    "temperature_range",
    "city_completeness",
    "duplicate_check",
]
