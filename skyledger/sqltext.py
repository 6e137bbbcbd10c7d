"""Loading the SQL statements kept beside each query, with their parameters filled in.

Each ``.sql`` file states in DuckDB's dialect what one query returns, over
views named after the tables.  Tests run it next to the Spark plan and compare.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

DEFAULT_RUN_TS = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)


def load(package: str, name: str, **params) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return fill(text, **params)


def fill(text: str, **params) -> str:
    for key in sorted(params, key=len, reverse=True):
        value = params[key]
        if isinstance(value, dt.datetime):
            value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        elif isinstance(value, dt.date):
            value = value.isoformat()
        text = text.replace(f":{key}", str(value))
    return text
