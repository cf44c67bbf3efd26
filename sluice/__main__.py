"""Command line: run one delivery job over a folder of tables.

    python -m sluice JOB --tables DIR --out DIR [--date yyyyMMdd] [--hour HH]
                         [--project NAME] [--collector URL | --sent-dir DIR | --dry-run]
                         [--writers N [--merge]]

    python -m sluice sql_events --query FILE --event NAME --id-column COLUMN
                         [--param NAME=VALUE ...] [--views TABLE,...] ...

The session comes from the environment (``spark-submit`` or a local default);
``--out`` should be on storage every executor sees.
"""

from __future__ import annotations

import argparse
import json
import sys

from sluice.operators.transport import DryRunTransport, FileTransport, HttpTransport
from sluice.session import build_session

JOBS = ("action_events", "api_events", "messaging", "logins", "collaboration", "tenant_profiles",
        "delete_profiles", "backfill_api_events", "action_path_events", "assembled_profiles", "activity_flags",
        "changed_profiles", "dead_letters", "daily_export", "sql_events", "jdbc_events")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m sluice", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=JOBS)
    p.add_argument("--tables", required=True, help="folder holding the input tables")
    p.add_argument("--out", required=True, help="fresh folder for outcomes and dead letters")
    p.add_argument("--date", help="run date (yyyyMMdd or yyyy-MM-dd)")
    p.add_argument("--last-date", help="last run date of a backfill")
    p.add_argument("--hour", help="run hour (HH) for hourly jobs")
    p.add_argument("--feeds", default="all", help="messaging, daily_export: feeds, comma separated, or 'all'")
    p.add_argument("--selector", type=int, default=0, help="logins: 0 both, 1 logins, 2 statistics")
    p.add_argument("--project", default="default")
    p.add_argument("--collector", help="collector URL (HTTP transport)")
    p.add_argument("--sent-dir", help="folder for a file transport (default: OUT/sent)")
    p.add_argument("--dry-run", action="store_true", help="check the records and send nothing")
    p.add_argument("--query", help="sql_events, jdbc_events: file with the query")
    p.add_argument("--event", help="sql_events, jdbc_events: name of the events")
    p.add_argument("--id-column", help="sql_events, jdbc_events: result column with the id")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="value of a marker of the query")
    p.add_argument("--views", default="", help="sql_events: tables below --tables that the query names")
    p.add_argument("--jdbc-url", help="jdbc_events: the database")
    p.add_argument("--jdbc-split", help="jdbc_events: numeric column whose ranges are read by a task each")
    p.add_argument("--jdbc-tasks", type=int, default=8, help="jdbc_events: number of these ranges")
    p.add_argument("--letters-of", metavar="JOB", help="dead_letters: only this job's letters")
    p.add_argument("--writers", type=int, default=None, help="most concurrent senders; negative: no limit")
    p.add_argument("--merge", action="store_true", help="reach the number of writers by merging partitions, without a shuffle")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    if args.job in ("sql_events", "jdbc_events") and not (args.query and args.event and args.id_column):
        p.error(f"{args.job} needs --query, --event and --id-column")
    if args.job == "jdbc_events" and not args.jdbc_url:
        p.error("jdbc_events needs --jdbc-url")
    if not all("=" in x for x in args.param):
        p.error("--param takes NAME=VALUE")

    spark = build_session(args.master)
    if args.dry_run:
        transport = DryRunTransport()
    elif args.collector:
        transport = HttpTransport(args.collector)
    else:
        transport = FileTransport(args.sent_dir or f"{args.out}/sent")
    from sluice.plans import (
        actions, activity, api, changes, collaboration, dead_letters, export, generic, logins, messaging, profiles, runs,
    )
    from sluice.plans.common import summary, table
    from sluice.sources.sql import load_query_text

    senders = ({} if args.writers is None else {"writers": args.writers}) | ({"shuffle": False} if args.merge else {})
    common = dict(spark=spark, root=args.tables, transport=transport, project=args.project, out_dir=args.out,
                  run_date=args.date, **senders)
    feeds = None if args.feeds == "all" else args.feeds.split(",")
    if args.job == "action_events":
        result = actions.deliver_action_events(**common, hour=args.hour)
    elif args.job == "api_events":
        result = api.deliver_api_events(**common, hour=args.hour)
    elif args.job == "messaging":
        result = messaging.deliver_messaging(**common, feeds=feeds)
    elif args.job == "logins":
        result = logins.deliver_daily_logins(**common, selector=args.selector)
    elif args.job == "collaboration":
        result = collaboration.deliver_collaboration(**common)
    elif args.job == "tenant_profiles":
        result = profiles.deliver_tenant_profiles(**common)
    elif args.job == "delete_profiles":
        result = profiles.deliver_profile_deletes(**common)
    elif args.job == "action_path_events":
        result = actions.deliver_action_path_events(**common)
    elif args.job == "assembled_profiles":
        result = profiles.deliver_assembled_profiles(**common)
    elif args.job == "activity_flags":
        result = activity.deliver_activity_flags(**common)
    elif args.job == "daily_export":
        _, result = export.run_export(spark, args.tables, args.date, "debug" if args.dry_run else "batch", feeds, transport,
                                      args.project, args.out, writers=args.writers)
    elif args.job in ("changed_profiles", "dead_letters"):  # --out keeps what earlier runs delivered
        if args.job == "changed_profiles":
            outcomes = changes.deliver_changed_profiles(spark, args.tables, transport, args.project, args.out, args.date,
                                                        **({} if args.writers is None else {"writers": args.writers}))
        else:
            outcomes = dead_letters.replay_dead_letters(table(spark, args.tables, "dead_letters"), transport, args.out,
                                                        args.letters_of, args.date, args.writers)
        result = summary(outcomes, args.job, args.date)
    elif args.job in ("sql_events", "jdbc_events"):
        query = dict(params=dict(x.split("=", 1) for x in args.param), event=args.event, id_col=args.id_column,
                     transport=transport, project=args.project, out_dir=args.out, run_date=args.date, **senders)
        if args.job == "sql_events":
            generic.register_tables(spark, args.tables, [v for v in args.views.split(",") if v])
            result = generic.deliver_sql_events(spark, args.query, **query)
        else:
            split = {"partition_column": args.jdbc_split, "num_partitions": args.jdbc_tasks} if args.jdbc_split else {}
            result = generic.deliver_jdbc_events(spark, args.jdbc_url, load_query_text(spark, args.query), **query, **split)
    else:
        out = runs.backfill_api_events(spark, args.tables, args.date, args.last_date or args.date, args.out,
                                       transport, args.project)
        print(json.dumps({"events": out.count()}))
        return 0
    reports = result.values() if isinstance(result, dict) else [result]
    flagged = False
    for r in reports:
        print(json.dumps({"job": r.job, "run_date": r.run_date, "sent": r.sent, "failed": r.failed,
                          "dead_letters": r.dead_letters, "flags": r.flags}))
        flagged = flagged or bool(r.flags)
    return 2 if flagged else 0


if __name__ == "__main__":
    sys.exit(main())
