"""Command line for the scheduled and backfill jobs, for ``spark-submit`` or ``python -m skyledger``.

Examples::

    python -m skyledger daily-run --lake /data/weather --day 2026-04-21
    python -m skyledger backfill --lake /data/weather --request 1009
    python -m skyledger report --lake /data/weather --query daily_rollup --out /data/exports/daily
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from skyledger import queries as Q
from skyledger.plans import incremental, repair
from skyledger.plans.lake import Lake
from skyledger.session import build_session


def _parse(argv):
    p = argparse.ArgumentParser(prog="skyledger")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="ingest, transform, refresh daily summaries and audit one day")
    run.add_argument("--lake", required=True)
    run.add_argument("--day", required=True, type=dt.date.fromisoformat)
    back = sub.add_parser("backfill", help="run one backfill request in its own mode")
    back.add_argument("--lake", required=True)
    back.add_argument("--request", required=True, type=int)
    rep = sub.add_parser("report", help="write one query's result as Parquet")
    rep.add_argument("--lake", required=True)
    rep.add_argument("--query", required=True)
    rep.add_argument("--out", required=True)
    for sp in (run, back, rep):
        sp.add_argument("--master", default=None, help="Spark master; left to spark-submit when absent")
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(master=args.master)
    now = dt.datetime.now(dt.timezone.utc)
    lake = Lake(spark, args.lake)
    if args.command == "daily-run":
        added = incremental.daily_run(lake, args.day, now).count()
        print(f"daily run {args.day}: {added} daily rows added")
    elif args.command == "backfill":
        mode = repair.request_mode(lake, args.request)
        if mode is None:
            print(f"request {args.request}: not found")
            return 1
        job = {"missing": repair.backfill_missing, "force": repair.backfill_force,
               "rebuild": repair.rebuild_from_bronze}[mode]
        rows = job(lake, args.request, now).count()
        print(f"request {args.request} ({mode}): {rows} rows recomputed")
    else:
        fn = getattr(Q, f"{args.query}_query", None)
        if fn is None:
            print(f"unknown query {args.query}")
            return 1
        fn(spark, args.lake).write.mode("overwrite").parquet(args.out)
        print(f"{args.query} written to {args.out}")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
