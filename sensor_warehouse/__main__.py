"""Command line for the daily chain.

    python -m sensor_warehouse daily-run --tables DIR --day 2024-03-24 --table FACTS \\
        --csv URI [--csv URI ...] [--jdbc-url URL --jdbc-driver CLASS]
    python -m sensor_warehouse fetch --tables DIR --replies DIR [--start D --end D]
    python -m sensor_warehouse extract --tables DIR --replies DIR --staging DIR --log DIR [--start D --end D]
    python -m sensor_warehouse load --tables DIR --staging DIR --table FACTS [--start D --end D]
    python -m sensor_warehouse publish --tables DIR --day D --table FACTS --csv URI ...
    python -m sensor_warehouse catch-up --tables DIR --start D --end D --table FACTS --csv URI ...

JDBC credentials are read from the environment variables named by
``--jdbc-user-env`` and ``--jdbc-password-env``, never from the command line.
``fetch``, ``extract``, ``load`` and ``publish`` are the steps of the chain, by default for today.
``extract`` reads the table ``responses`` and ``load`` the table ``measurements`` unless told where
the step before stored its rows.  ``catch-up`` lists the execution dates never published and runs the daily
chain for each, oldest first, one at a time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from sensor_warehouse.plans import chain, jobs, loading, scheduling
from sensor_warehouse.plans.catalog import API_BASE
from sensor_warehouse.session import get_or_create_session


def _jdbc(args) -> dict | None:
    if not args.jdbc_url:
        return None
    props = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
    if args.jdbc_user_env:
        props["user"] = os.environ[args.jdbc_user_env]
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    return {"url": args.jdbc_url, "table": args.jdbc_table, "properties": props}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensor_warehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-run", "fetch", "extract", "load", "publish", "catch-up"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of input tables ({name}.parquet)")
        p.add_argument("--day", default=dt.datetime.now(dt.timezone.utc).date().isoformat(),
                       help="run day (default: today, UTC)")
        p.add_argument("--start")
        p.add_argument("--end")
        p.add_argument("--table", help="ORC fact table folder")
        p.add_argument("--csv", action="append", default=[], help="CSV target folder URI (repeatable)")
        p.add_argument("--replies", help="folder of stored API replies")
        p.add_argument("--api", default=API_BASE, help="address of the measurements API")
        p.add_argument("--staging")
        p.add_argument("--log")
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-table", default="latest")
        p.add_argument("--jdbc-driver")
        p.add_argument("--jdbc-user-env")
        p.add_argument("--jdbc-password-env")
    args = parser.parse_args(argv)
    first, last = args.start or args.day, args.end or args.day

    spark = get_or_create_session()
    if args.command == "daily-run":
        out = jobs.daily_run(spark, args.tables, args.day, table=args.table, csv_folders=args.csv or None,
                             jdbc=_jdbc(args))
        print(f"published {out.count()} snapshot rows for {args.day}")
    elif args.command == "publish":
        out = jobs.publish_facts(spark, args.tables, args.day, args.table, args.csv or None, _jdbc(args))
        print(f"published {out.count()} snapshot rows")
    elif args.command == "fetch":
        chain.fetch_days(spark, args.tables, first, last, args.replies, args.api).groupBy("outcome").count().show()
    elif args.command == "extract":
        log = jobs.extract_days(spark, args.tables, first, last, args.staging, args.log, args.replies)
        log.groupBy("outcome").count().show()
    elif args.command == "load":
        if args.staging:
            appended = chain.load_staged(spark, args.tables, first, last, args.staging, args.table)
        else:
            appended = loading.load_days(spark, args.tables, first, last, table=args.table)
        print(f"appended {appended.count()} facts")
    elif args.command == "catch-up":
        pending = scheduling.catch_up_runs(spark, args.tables, args.start, args.end)
        for row in pending.select("run_date").collect():
            jobs.daily_run(spark, args.tables, row.run_date, table=args.table, csv_folders=args.csv or None,
                           jdbc=_jdbc(args))
            print(f"reran {row.run_date}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
