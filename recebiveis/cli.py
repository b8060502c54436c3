"""Command line: run a report job for a user or group over a landing folder.

Examples::

    python -m recebiveis report --source /data/landing --user campinas.01 \\
        --start 2024-01-01 --end 2024-06-30 --etapa PAGO --output /data/out/report
    python -m recebiveis publish --source /data/landing
    python -m recebiveis upsert --source /data/landing --target /data/current \\
        --checkpoint /data/checkpoints/upsert --follow

Output folders must not exist yet: a job never replaces a path it is given.
The published per-group dataset is the exception by design; it lives under
the session's shared work folder and is replaced group by group.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.jobs.reports import load_partials, load_working_rows
from recebiveis.operators.aggregate import SUMMARY_KEYS
from recebiveis.operators.filters import ADMIN_GROUP, DateFilter, ReportFilters
from recebiveis.operators.formatting import REPORT_OUTPUT, order_report
from recebiveis.operators.lineage import materialize
from recebiveis.plans import report as plans
from recebiveis.session import build_session
from recebiveis.sources.sinks import CSV_OPTIONS, header_names
from recebiveis.sources.tables import Sources


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def resolve_group(spark: SparkSession, folder: str, user: str | None, group: str | None) -> str:
    """The group that scopes the rows: given directly, or looked up for the user."""
    if group:
        return group
    if user is None:
        return ADMIN_GROUP
    found = plans.resolve_user_group(Sources(spark, folder).entitlements, user)
    return found.first()["user_group"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``;``-separated text with display headers, in order over the numbered part files; fails if ``path`` exists."""
    headers = header_names(df)
    df.select(*[F.col(c).alias(headers[c]) for c in df.columns]).write.options(**CSV_OPTIONS).csv(path)


def _filters(args) -> ReportFilters:
    return ReportFilters(
        DateFilter.from_bounds(_date(args.start), _date(args.end)),
        tuple(args.cedente or ()),
        tuple(args.gerente or ()),
        tuple(args.etapa or ()),
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recebiveis", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, help_text in [
        ("report", "commissioning report: lines and TOTAL"),
        ("counts", "report caption counts"),
        ("export", "export body: first 20 detail rows and TOTAL"),
        ("panels", "top-10 panels by client, manager and stage"),
    ]:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True, help="landing folder with the source tables")
        who = p.add_mutually_exclusive_group()
        who.add_argument("--user", help="requesting user; the group comes from the entitlements")
        who.add_argument("--group", help="group to scope the rows to (ADM sees everything)")
        p.add_argument("--start", help="first day of the period, yyyy-mm-dd")
        p.add_argument("--end", help="last day of the period, yyyy-mm-dd")
        p.add_argument("--cedente", action="append", help="client to keep (repeatable)")
        p.add_argument("--gerente", action="append", help="manager to keep (repeatable)")
        p.add_argument("--etapa", action="append", help="stage to keep (repeatable)")
        p.add_argument("--output", required=True, help="new folder for the ;-separated result")
    pub = sub.add_parser("publish", help="every group's report, one folder per group")
    pub.add_argument("--source", required=True)
    ups = sub.add_parser("upsert", help="merge landed operations into the current-state table")
    ups.add_argument("--source", required=True)
    ups.add_argument("--target", required=True)
    ups.add_argument("--checkpoint", required=True)
    ups.add_argument("--follow", action="store_true", help="keep running, one batch a minute")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "publish":
        from recebiveis.jobs.users import publication_path, publish_report

        publish_report(spark, args.source)
        print(publication_path(spark, args.source))
        return 0
    if args.job == "upsert":
        from recebiveis.streaming.upsert import start_upsert

        query, _ = start_upsert(spark, args.source, args.target, args.checkpoint, available_now=not args.follow)
        query.awaitTermination()
        return 0

    group = resolve_group(spark, args.source, args.user, args.group)
    filters = _filters(args)
    if args.job == "export":
        rows = load_working_rows(spark, args.source)
        result = plans.detail_export(rows, group, filters).orderBy("linha")
    else:
        partials = load_partials(spark, args.source, group=group, filters=filters)
        if args.job == "report":
            report = plans.report_from_rows_partials(materialize(partials), list(SUMMARY_KEYS))
            result = order_report(report).select(*REPORT_OUTPUT)
        elif args.job == "counts":
            result = plans.counts_from_partials(partials)
        else:
            result = plans.panels_from_partials(partials).orderBy("dimension", "posicao")
    write_csv(result, args.output)
    print(f"{args.job} for group {group!r} written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
