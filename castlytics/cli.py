"""Command line for the scheduled jobs and for printing or storing any report.

    python -m castlytics report top_streamers /data/platform --show 20
    python -m castlytics report cohort_retention /data/platform --out /data/out/cohorts
    python -m castlytics report top_streamers /data/platform --set k=50
    python -m castlytics sql "SELECT count(*) FROM streams" /data/platform
    python -m castlytics nightly /data/raw /data/nightly
    python -m castlytics dashboard /data/platform /data/dashboard
    python -m castlytics export-bi /data/platform /data/extracts
    python -m castlytics live-daily-revenue /data/incoming/gift_transactions /data/live

On a cluster the same commands run under ``spark-submit``; the session takes
its master and resources from there.
"""

from __future__ import annotations

import argparse
import inspect
import json

from castlytics.plans import reports, warehouse
from castlytics.session import build_session
from castlytics.streaming import alerts, live, trending, visits

REPORTS = {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and not name.startswith("_")}

LIVE = {
    "live-daily-revenue": live.live_daily_revenue,
    "live-stream-gift-totals": live.live_stream_gift_totals,
    "live-superchat-totals": live.live_superchat_totals,
    "live-gift-alerts": alerts.live_gift_alerts,
    "live-trending-streams": trending.live_trending_streams,
    "upsert-user-sessions": live.upsert_user_sessions,
}


def option(text: str) -> tuple[str, object]:
    """NAME=VALUE as a pair; the value is read as JSON if it is, else taken as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="castlytics", description=__doc__.split("\n")[0])
    p.add_argument("--master", help="Spark master, when not run under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="compute one report over a folder of tables")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("folder")
    r.add_argument("--set", action="append", default=[], type=option, metavar="NAME=VALUE",
                   help="a parameter of the report, such as k=50 or tier=gold; the value is read as "
                        "JSON where it is valid JSON")
    q = sub.add_parser("sql", help="run a SQL statement over the tables, registered by name")
    q.add_argument("query")
    q.add_argument("folder")
    for j in (r, q):
        j.add_argument("--out", help="store the result as Parquet here instead of printing it")
        j.add_argument("--show", type=int, default=50, help="rows to print")
    for name, help_ in (("nightly", "load, check, clean, refresh totals, extracts, readout"),
                        ("dashboard", "store every dashboard figure"),
                        ("export-bi", "write the six BI extracts as CSV")):
        j = sub.add_parser(name, help=help_)
        j.add_argument("source")
        j.add_argument("out")
    for name in LIVE:
        j = sub.add_parser(name, help="update live totals from the files arrived so far")
        j.add_argument("source", help="folder where the fact files arrive")
        j.add_argument("state", help="folder for the change log and the stream checkpoint")
        j.add_argument("--max-files-per-trigger", type=int)
    j = sub.add_parser("live-visits", help="update users' visits from the views and messages arrived so far")
    j.add_argument("views", help="folder where files of the watch log arrive")
    j.add_argument("messages", help="folder where files of the chat arrive")
    j.add_argument("state", help="folder for the change log and the stream checkpoint")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command in ("report", "sql"):
        df = (warehouse.run_sql(spark, args.folder, args.query) if args.command == "sql"
              else REPORTS[args.name](spark, args.folder, **dict(args.set)))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    if args.command == "nightly":
        result = warehouse.nightly_refresh(spark, args.source, args.out)
    elif args.command == "dashboard":
        result = warehouse.dashboard_refresh(spark, args.source, args.out)
    elif args.command == "export-bi":
        result = warehouse.export_bi_extracts(spark, args.source, args.out)
    elif args.command == "live-visits":
        result = visits.live_visits(spark, args.views, args.messages, args.state)
    else:
        result = LIVE[args.command](spark, args.source, args.state, args.max_files_per_trigger)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
