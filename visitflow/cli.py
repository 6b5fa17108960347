"""Command-line interface. Pass ``@file`` to read arguments from a file, one per line."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from visitflow.catalog import find_queries
from visitflow.delivery.batches import BatchSender
from visitflow.delivery.federated import run_federated_report
from visitflow.delivery.publishing import publish
from visitflow.delivery.records import ValidatedRecords, validate_records
from visitflow.delivery.sync import compute_report, run_jobs
from visitflow.periods import REPORTING_START, TIME_ZONE, Period, local_now, local_today
from visitflow.receiver.monitoring import compute_corrections
from visitflow.reports import REPORTS, VISIT_TYPE, Report
from visitflow.session import build_session
from visitflow.sinks.endpoints import DEFAULT_TIMEOUT
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.databases import Database
from visitflow.sources.extract import extract_tables
from visitflow.sources.pooling import FacilityPool, read_extracts
from visitflow.sources.statements import run_statements
from visitflow.sources.tables import Source, open_tables
from visitflow.streaming.alerts import OutagesJob, UncodedVisitsJob
from visitflow.streaming.drug_totals import DrugTotalsJob
from visitflow.streaming.receiver import ReceiverJob
from visitflow.streaming.repeats import RemedJob
from visitflow.streaming.visit_types import EditedCountsJob, VisitCountsJob
from visitflow.warehouse.scheduled import refresh_reports
from visitflow.warehouse.summaries import refresh_report, remed_history_backfill

PASSWORD_ENV_VAR = "VISITFLOW_DB_PASSWORD"

_REPORTS = {report.name: report for report in REPORTS}
_STREAMS = {
    "visit-counts": VisitCountsJob,
    "edited-counts": EditedCountsJob,
    "repeats": RemedJob,
    "receiver": ReceiverJob,
    "drug-totals": DrugTotalsJob,
    "uncoded-visits": UncodedVisitsJob,
    "outages": OutagesJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("visitflow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _sync(options: Namespace) -> int:
    """Compute, validate and deliver the reports, continuing if one fails."""
    reports = [_REPORTS[options.report]] if options.report else REPORTS
    if options.strict:
        reports = [replace(report, strict=True) for report in reports]
    if options.compact:
        reports = [replace(report, indented_preview=False) for report in reports]
    statements = [path.read_text(encoding="utf-8-sig") for path in options.sql_file]
    if statements and not options.report:
        raise SystemExit("--sql-file needs --report, to say which report it replaces")
    if options.in_database and options.source:
        raise SystemExit("--in-database needs a database as the source")
    spark = build_session()
    source = _resolve_source(options)
    today = options.today or local_today(options.time_zone)

    def compute_records(report: Report) -> ValidatedRecords:
        if options.in_database:
            return run_federated_report(spark, [source], report, today, statements)
        if statements:
            return validate_records(
                run_statements(open_tables(spark, source), statements), report
            )
        return compute_report(
            open_tables(spark, source), report, today, options.per_facility
        )

    destinations = {name: getattr(options, f"{name}_url") for name in _REPORTS}
    runs = run_jobs(
        compute_records, destinations, options.timeout, options.dry_run, reports
    )
    for run in runs:
        if options.dry_run and run.delivery:
            for request in run.delivery.requests.orderBy(
                "request_id"
            ).toLocalIterator():
                print(request.request_body)
    return max(run.exit_code for run in runs)


def _resend(options: Namespace) -> None:
    """Post only the visit-type records that are missing or incorrect at the receiver."""
    tables = open_tables(build_session(), _resolve_source(options))
    period = Period(REPORTING_START, options.today or local_today(options.time_zone))
    publish(
        validate_records(compute_corrections(tables, period), VISIT_TYPE),
        options.url,
        options.timeout,
    )


def _send_batches(options: Namespace) -> None:
    """Post the submitted batches that the receiver has not confirmed yet."""
    spark = build_session()
    report_rows = open_tables(spark, _resolve_source(options))["report_rows"]
    sender = BatchSender(spark, options.target)
    sender.deliver(report_rows, options.url, options.timeout, options.connections)


def _refresh(options: Namespace) -> int:
    """Refresh both stored reports as of now, or a single report as of a given time."""
    spark = build_session()
    source = _resolve_source(options)
    if not options.report:
        if options.at or options.as_loaded or options.with_edits:
            raise SystemExit("--at, --as-loaded and --with-edits need --report")
        return (
            1
            if refresh_reports(spark, source, options.target, options.time_zone)
            else 0
        )
    report = _REPORTS[options.report]
    run_at = options.at or local_now(options.time_zone)
    refresh_report(
        spark,
        source,
        report,
        run_at,
        options.target,
        options.as_loaded,
        options.with_edits,
    )
    return 0


def _pool(options: Namespace) -> None:
    """Load the facilities' extracts into the pooled tables."""
    spark = build_session()
    FacilityPool(spark, options.target).load(
        read_extracts(spark, options.extracts), options.load
    )


def _folders(options: Namespace) -> None:
    """Print a stored table's Parquet directories, for external tools and retention cleanup."""
    table = StoredTable(build_session(), options.table)
    if not table.exists():
        raise SystemExit(f"no table has been stored at {options.table}")
    for folder in table.superseded_folders() if options.superseded else table.folders():
        print(folder)


def _backfill(options: Namespace) -> None:
    """Backfill the daily repeat-medication series for a date range."""
    remed_history_backfill(
        build_session(),
        _resolve_source(options),
        options.target,
        options.first,
        options.last,
    )


def _extract(options: Namespace) -> None:
    """Extract the reports' source tables to a directory."""
    extract_tables(build_session(), _resolve_source(options), options.target)


def _stream(options: Namespace) -> None:
    """Run a streaming job that updates a stored table as files arrive."""
    if not options.source:
        raise SystemExit("a stream needs a folder as the source")
    get_today = partial(local_today, options.time_zone)
    job = _STREAMS[options.job](
        build_session(), options.source, options.target, today=get_today
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _run(options: Namespace) -> None:
    """Run a built-in query and show the result or write it as Parquet."""
    query = find_queries().get(options.query)
    if query is None:
        raise SystemExit(
            f"there is no query named {options.query}; see the list command"
        )
    query_params = inspect.signature(query).parameters
    option_values = {
        name: getattr(options, name) for name in ("target", "today", "period")
    }
    kwargs = {name: value for name, value in option_values.items() if value}
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise SystemExit(f"{options.query} takes no --{unsupported[0]}")
    result = query(build_session(), _resolve_source(options), **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _resolve_source(options: Namespace) -> Source:
    return options.source or Database.server(
        options.db_type,
        host=options.db_host,
        user=options.db_user,
        password=os.environ.get(PASSWORD_ENV_VAR),
        name=options.db_name,
        port=options.db_port,
        charset=options.db_charset,
    )


def _parse_period(text: str) -> Period:
    first, last = text.split("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="a folder of Parquet tables or extracts")
    source_group.add_argument(
        "--db-host", help=f"a database server; set {PASSWORD_ENV_VAR} too"
    )
    parser.add_argument(
        "--db-type", default="mysql", help="mysql, mariadb, postgres or postgresql"
    )
    parser.add_argument("--db-port", type=int)
    parser.add_argument("--db-user")
    parser.add_argument("--db-name")
    parser.add_argument("--db-charset", default="utf8")
    parser.add_argument(
        "--time-zone", default=TIME_ZONE, help="where 'today' and 'now' are taken"
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="visitflow", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_source: bool = True
    ) -> ArgumentParser:
        parents = [_build_source_parser()] if needs_source else []
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    _add_delivery_commands(add_command)
    _add_storage_commands(add_command)

    run = add_command("run", _run)
    run.add_argument("query")
    run.add_argument("--target", help="the folder for what the query stores")
    run.add_argument(
        "--period", type=_parse_period, help="such as 2026-04-01..2026-04-30"
    )
    run.add_argument("--today", type=date.fromisoformat)
    run.add_argument("--output", help="a new folder for the result")

    add_command("list", _list, needs_source=False)
    return parser


def _add_delivery_commands(add_command: Callable[..., ArgumentParser]) -> None:
    sync = add_command("sync", _sync)
    sync.add_argument("--report", choices=_REPORTS, help="only this report")
    for name in _REPORTS:
        sync.add_argument(
            f"--{name.replace('_', '-')}-url", help="where this report is posted"
        )
    sync.add_argument(
        "--dry-run", action="store_true", help="print the JSON instead of posting"
    )
    sync.add_argument(
        "--compact", action="store_true", help="never indent the printed JSON"
    )
    sync.add_argument(
        "--strict", action="store_true", help="let any refused report fail"
    )
    sync.add_argument(
        "--per-facility", action="store_true", help="keep pooled facilities apart"
    )
    sync.add_argument(
        "--in-database", action="store_true", help="let the server do the computing"
    )
    sync.add_argument(
        "--sql-file",
        type=Path,
        action="append",
        default=[],
        help="one statement; may be repeated",
    )

    resend = add_command("resend", _resend)
    batches = add_command("batches", _send_batches)
    for parser in (sync, resend):
        parser.add_argument("--today", type=date.fromisoformat)
    for parser in (resend, batches):
        parser.add_argument("--url", required=True, help="where the records are posted")
    for parser in (sync, resend, batches):
        parser.add_argument(
            "--timeout", type=float, default=DEFAULT_TIMEOUT, help="in seconds"
        )
    batches.add_argument(
        "--connections", type=int, help="how many facilities send at a time"
    )
    batches.add_argument(
        "--target", required=True, help="the folder for receipts and quarantine"
    )


def _add_storage_commands(add_command: Callable[..., ArgumentParser]) -> None:
    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--report", choices=_REPORTS, help="only this one, in --target itself"
    )
    refresh.add_argument(
        "--at", type=datetime.fromisoformat, help="the time of the run"
    )
    refresh.add_argument(
        "--as-loaded", action="store_true", help="ignore rows loaded after that"
    )
    refresh.add_argument(
        "--with-edits", action="store_true", help="apply ovst_edits to the visits"
    )

    pool = add_command("pool", _pool, needs_source=False)
    pool.add_argument(
        "--extracts", required=True, help="a folder with one folder per facility"
    )
    pool.add_argument(
        "--load", type=int, required=True, help="greater than in any earlier load"
    )

    folders = add_command("folders", _folders, needs_source=False)
    folders.add_argument("table")
    folders.add_argument(
        "--superseded", action="store_true", help="those that may be removed"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )

    for parser in (refresh, pool, backfill, stream, add_command("extract", _extract)):
        parser.add_argument(
            "--target", required=True, help="the folder that the job maintains"
        )
