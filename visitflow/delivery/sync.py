"""Sync jobs that compute, validate and deliver reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from visitflow.delivery.publishing import DeliveryResult, DeliveryError, publish
from visitflow.delivery.records import ValidatedRecords, validate_records
from visitflow.periods import REPORTING_START, Period
from visitflow.plans.pairing import RepeatSearch
from visitflow.plans.repeats import remed_by_facility, summarize_repeats
from visitflow.plans.visit_types import compute_daily_counts
from visitflow.reports import REPORTS, VISIT_TYPE, Report
from visitflow.sinks.endpoints import DEFAULT_TIMEOUT, Endpoint, as_endpoint
from visitflow.sources.statements import run_statements
from visitflow.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)


def compute_report(
    tables: Tables, report: Report, today: date, per_facility: bool = False
) -> ValidatedRecords:
    """Compute and validate the records that a run on ``today`` restates.

    Visit types are always counted per facility. Repeats are attributed to the home facility,
    unless the tables contain multiple facilities and ``per_facility`` is set.
    """
    restated_period = Period.trailing(today)
    if report.name == VISIT_TYPE.name:
        report_df = compute_daily_counts(tables, Period(REPORTING_START, today))
    elif per_facility:
        report_df = remed_by_facility(tables.spark, tables, restated_period)
    else:
        report_df = summarize_repeats(
            RepeatSearch(tables, restated_period).repeats(), tables, restated_period
        )
    return validate_records(report_df, report)


def sync_report(
    spark: SparkSession,
    source: Source,
    report: Report,
    today: date,
    destination: Endpoint | str | None,
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
    per_facility: bool = False,
) -> DeliveryResult:
    """Compute one of the two reports and deliver it. Only a dry run needs no destination."""
    endpoint = None if dry_run else as_endpoint(destination)
    validated = compute_report(open_tables(spark, source), report, today, per_facility)
    return publish(validated, endpoint, timeout, dry_run)


def sync_statements(
    spark: SparkSession,
    source: Source,
    statements: Sequence[str],
    destination: Endpoint | str | None,
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
    report: Report = VISIT_TYPE,
) -> DeliveryResult:
    """Run custom Spark SQL and deliver its last result set in place of a built-in report."""
    result_df = run_statements(open_tables(spark, source), statements)
    return publish(validate_records(result_df, report), destination, timeout, dry_run)


@dataclass(frozen=True)
class JobRun:
    """The result of one sync job. ``records`` is ``None`` if the report could not be computed."""

    report_name: str
    started_at: datetime
    ended_at: datetime
    records: int | None
    delivery: DeliveryResult | None
    error: Exception | None

    @property
    def exit_code(self) -> int:
        return 0 if self.error is None else 1

    @property
    def status_code(self) -> int | None:
        if isinstance(self.error, DeliveryError):
            return self.error.status_code
        return self.delivery.status_code if self.delivery else None


def sync_all(
    spark: SparkSession,
    source: Source,
    today: date,
    destinations: Mapping[str, Endpoint | str],
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
) -> list[JobRun]:
    """Run both jobs, visit types first. This is the entry point for the twice-daily schedule."""
    compute = partial(compute_report, open_tables(spark, source), today=today)
    return run_jobs(compute, destinations, timeout, dry_run)


def run_jobs(
    compute: Callable[[Report], ValidatedRecords],
    destinations: Mapping[str, Endpoint | str],
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
    reports: Sequence[Report] = REPORTS,
) -> list[JobRun]:
    """Compute and deliver reports sequentially, looking up each destination by report name.

    A job's failure is logged and returned, and never prevents the next job from running.
    """
    runs = []
    for report in reports:
        started_at = datetime.now(UTC)
        log.info("%s: started", report.name)
        record_count = delivery = failure = None
        try:
            endpoint = None if dry_run else as_endpoint(destinations.get(report.name))
            validated = compute(report)
            record_count = validated.size
            delivery = publish(validated, endpoint, timeout, dry_run)
            log.info("%s: finished", report.name)
        except Exception as error:
            failure = error
            log.error("%s: failed: %s", report.name, error)
        runs.append(
            JobRun(
                report.name,
                started_at,
                datetime.now(UTC),
                record_count,
                delivery,
                failure,
            )
        )
    return runs
