"""Calling the weather service from executors and landing the responses as payload rows.

Requests (one per location and day, see ``fetch_requests``) are spread over
``partitions`` tasks; each task calls the transport for its requests with
retries and exponential backoff, so the partition count caps the load on the
service.  Responses are landed as payload rows and never re-fetched by later
stages: lazy re-evaluation reads the landed rows, not the service.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import config, schemas

# A transport takes one request (location_id, latitude, longitude, day, endpoint) and returns
# {"start_s", "end_s", "interval_s", and one list per variable}, or raises on failure.
Transport = Callable[[dict], dict]

RETRIES = 5
BACKOFF_SECONDS = 0.2

_LANDED = schemas.PAYLOADS


class JsonHttpTransport:
    """Hourly variables for one UTC day from a JSON endpoint taking latitude, longitude and a day.

    ``base_urls`` maps an endpoint name (``forecast``, ``archive``) to its URL.
    The response's ``hourly.time`` axis (epoch seconds) gives start, step and end.
    """

    def __init__(self, base_urls: dict[str, str], timeout: float = 30.0):
        self.base_urls = dict(base_urls)
        self.timeout = timeout

    def __call__(self, request: dict) -> dict:
        day = request["day"].isoformat() if hasattr(request["day"], "isoformat") else str(request["day"])
        query = urllib.parse.urlencode({
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "hourly": ",".join(config.VARIABLES),
            "start_date": day,
            "end_date": day,
            "timezone": "UTC",
            "timeformat": "unixtime",
        })
        url = f"{self.base_urls[request['endpoint']]}?{query}"
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            body = json.loads(resp.read().decode("utf-8"))
        hourly = body["hourly"]
        times = hourly["time"]
        step = times[1] - times[0] if len(times) > 1 else 3600
        out = {"start_s": times[0], "end_s": times[-1] + step, "interval_s": step}
        for v in config.VARIABLES:
            out[v] = hourly.get(v)
        return out


def _call_with_retries(transport: Transport, request: dict, retries: int, backoff: float) -> dict | None:
    for attempt in range(retries + 1):
        try:
            return transport(request)
        except Exception:
            if attempt == retries:
                return None
            time.sleep(backoff * (2 ** attempt))
    return None


def _fetch_partition(transport: Transport, retries: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                response = _call_with_retries(transport, request, retries, backoff)
                row = {
                    "location_id": request["location_id"],
                    "batch_day": request["day"],
                    "endpoint": request["endpoint"],
                    "requested_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                }
                response = response or {}
                for key in ["start_s", "end_s", "interval_s"]:
                    row[key] = response.get(key)
                for v in config.VARIABLES:
                    values = response.get(v)
                    row[v] = None if values is None else [None if x is None else float(x) for x in values]
                out.append(row)
            yield pd.DataFrame(out, columns=[f.name for f in _LANDED.fields if f.name != "payload_id"])
    return run


def fetch_payloads(requests: DataFrame, transport: Transport, partitions: int = 8, retries: int = RETRIES,
                   backoff: float = BACKOFF_SECONDS) -> DataFrame:
    """Call ``transport`` for every request on the executors and return landed payload rows.

    A request that still fails after the retries lands with a null time axis and
    null arrays, so it is reported by ``payload_rejects`` instead of failing the
    batch.  ``payload_id`` is a hash of location, day, endpoint and request time.
    """
    fields = [f for f in _LANDED.fields if f.name != "payload_id"]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spread = requests.select("location_id", "latitude", "longitude", "day", "endpoint").repartition(
        partitions, "location_id", "day"
    )
    landed = spread.mapInPandas(_fetch_partition(transport, retries, backoff), out_schema)
    payload_id = F.xxhash64("location_id", "batch_day", "endpoint", "requested_at")
    return landed.withColumn("payload_id", payload_id).select(*schemas.column_names(_LANDED))


def land_payloads(landed: DataFrame, root: str) -> None:
    """Append landed payloads to the payloads table, partitioned by requested day."""
    landed.write.mode("append").partitionBy("batch_day").parquet(f"{root.rstrip('/')}/payloads.parquet")
