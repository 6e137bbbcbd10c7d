"""Asking the weather service for many stations at once, and landing every answer exactly once.

One call covers the stations of one day.  Stations that it leaves unanswered are asked for again, up
to a number of retries.  Calls are made inside one write to storage; everything later reads what was
written, so however often a result is evaluated, the service is not asked again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import config, schemas
from skyledger.plans.incremental import ingest_payloads, run_label, run_recorded
from skyledger.plans.lake import Lake, stable

#: Takes a call (a row of the calls table as a dict), the stations still to answer and the attempt
#: (from 1); returns the answers by station, each with ``response_id``, ``requested_at`` and ``body``.
#: Stations left out, or an exception, count as failures.
CallTransport = Callable[[dict, list[int], int], dict[int, dict]]

RETRIES = 5
AXIS = {"start_s": "time", "end_s": "time_end", "interval_s": "interval"}


def recorded_calls(responses: DataFrame) -> DataFrame:
    """Calls with their recorded attempts, to be answered by ``recorded_answers``; a call has few stations."""
    attempt = F.struct("attempt", "location_id", "response_id", "status", "requested_at", "body")
    return responses.groupBy("call_id").agg(
        F.min("batch_day").alias("batch_day"), F.min("endpoint").alias("endpoint"),
        F.collect_set("location_id").alias("stations"), F.collect_list(attempt).alias("recorded"),
    )


def recorded_answers(call: dict, stations: list[int], attempt: int) -> dict[int, dict]:
    """A transport that replays what the service answered to this attempt."""
    wanted, found = set(stations), {}
    for r in sorted(call["recorded"], key=lambda r: r["response_id"], reverse=True):
        if r["attempt"] == attempt and r["status"] == 200 and r["location_id"] in wanted:
            found[r["location_id"]] = r
    return found


def _number(value, kind):
    return kind(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def decoded(body: str | None) -> dict:
    """Time axis and variables of an answer, as they stand; empty unless it is one whole JSON object."""
    try:
        answer = json.loads(body)
    except (TypeError, ValueError):
        return {}
    hourly = answer.get("hourly") if isinstance(answer, dict) else None
    if not isinstance(hourly, dict):
        return {}
    out = {name: _number(hourly.get(part), int) for name, part in AXIS.items()}
    for name, values in zip(config.VARIABLES, hourly.get("variables") or []):
        out[name] = [_number(x, float) for x in values] if isinstance(values, list) else None
    return out


def _asked(transport: CallTransport, retries: int, backoff: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = ["call_id", *schemas.column_names(schemas.PAYLOADS)]

    def ask(calls: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in calls:
            rows = []
            for call in part.to_dict("records"):
                open_, answers = sorted(call["stations"]), {}
                for attempt in range(1, retries + 2):
                    try:
                        answers |= transport(call, open_, attempt)
                    except Exception:
                        pass
                    open_ = [s for s in open_ if s not in answers]
                    if not open_:
                        break
                    if backoff and attempt <= retries:
                        time.sleep(backoff * 2 ** (attempt - 1))
                for station in call["stations"]:
                    one = answers.get(station, {})
                    rows.append({"call_id": call["call_id"], "location_id": station, "batch_day": call["batch_day"], "endpoint": call["endpoint"],
                                 "payload_id": one.get("response_id"), "requested_at": one.get("requested_at"), **decoded(one.get("body"))})
            out = pd.DataFrame(rows, columns=columns).astype(object)
            yield out.where(out.notna(), None)

    return ask


def land_calls(lake: Lake, calls: DataFrame, transport: CallTransport, run_ts: dt.datetime, retries: int = RETRIES,
               backoff: float = 0.0, ingest: bool = True) -> DataFrame:
    """Make the calls that no earlier run made, land the answers as payloads and ingest them (unless told not to).

    ``calls`` has ``call_id``, ``batch_day``, ``endpoint``, ``stations`` and whatever the transport needs.
    The table ``service_calls`` lists each call and station with the payload it led to; ``payload_id``
    is null where the service gave no answer, ``decoded`` false where its body was no whole JSON
    object.  Payloads that can't become rows are listed in ``payload_rejects``.  A run that stopped is
    finished from its stored answers.  Returns the payloads landed by this call.
    """
    fields = ", ".join(["call_id long", *(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAYLOADS.fields)])

    def select() -> DataFrame:
        return calls.join(lake.read("service_calls").select("call_id").distinct(), "call_id", "left_anti")

    def ask(chosen: DataFrame) -> DataFrame:
        return chosen.mapInPandas(_asked(transport, retries, backoff), fields)

    def apply(rows: DataFrame) -> None:
        answered = rows.where("payload_id is not null")
        for name, new, key in (
            ("payloads", answered.drop("call_id"), "payload_id"),
            ("service_calls", rows.withColumn("decoded", F.col("start_s").isNotNull()), "call_id"),
        ):
            old = lake.rows_of_days(name, "batch_day", rows).join(new.select(key), key, "left_anti")
            columns = schemas.column_names(schemas.TABLES[name])
            lake.replace_partitions(name, stable(old.select(*columns).unionByName(new.select(*columns))))

    made = run_recorded(lake, "fetch", run_label(run_ts), select, apply, ask)
    if ingest:
        ingest_payloads(lake, run_ts)
    landed = lake.read("service_calls").join(made.select("call_id").distinct(), "call_id", "left_semi")
    return lake.read("payloads").join(landed.select("payload_id"), "payload_id", "left_semi").select(*schemas.column_names(schemas.PAYLOADS))
