"""Run the delivery jobs against mock receivers, without opening a network port.

These simulations run the real jobs on real tables and return the data a receiver would get, so a
new installation, query or error policy can be tested before it is connected to a dashboard.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import files
from visitflow.delivery.batches import BatchSender, filter_valid_batches
from visitflow.delivery.publishing import DeliveryError, publish, build_request_bodies
from visitflow.delivery.records import (
    ValidatedRecords,
    validate_records,
    normalize_report_rows,
)
from visitflow.delivery.sync import (
    compute_report,
    run_jobs,
    sync_report,
    sync_statements,
)
from visitflow.operators.frames import create_literal_df, union_all
from visitflow.operators.keyed import get_latest_per_key, sum_by_key
from visitflow.periods import ANALYSIS_DAY, REPORTED_PERIOD, Period
from visitflow.receiver.monitoring import compute_corrections
from visitflow.reports import REMED, REPORTS, VISIT_TYPE, Report
from visitflow.sinks.endpoints import Endpoint, StubEndpoint, FolderEndpoint, Response
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import new_temp_path

# A custom report that covers telemedicine only, but over all dates.
TELEMEDICINE_STATEMENTS = (
    """
    CREATE OR REPLACE TEMPORARY VIEW remote_visits AS
    SELECT if(hcode <> '', hcode, (SELECT min(hospitalcode) FROM opdconfig)) AS hoscode, vstdate
    FROM ovst
    WHERE vstdate IS NOT NULL
      AND ovstist IN (SELECT ovstist FROM ovstist WHERE export_code = '5')
    """,
    "SELECT count(*) AS visits FROM remote_visits",
    """
    SELECT hoscode, to_date(vstdate) AS visit_date, count(*) AS visit_type_5,
           max(vstdate) AS last_visit_at
    FROM remote_visits
    GROUP BY ALL
    """,
    "DROP VIEW remote_visits",
)

MOCK_RESPONSES = {
    "accepting": Response(200, '{"code": 200, "status": "success"}'),
    "rejecting": Response(400, '{"code": 400, "status": "error"}'),
    "unreachable": None,
}

_JOB_OUTCOME_SCHEMA = {
    "receiver": "string",
    "report_name": "string",
    "records": "bigint",
    "status_code": "int",
    "exit_code": "int",
}


class MockReceiver:
    """A receiver that accepts all requests and stores them in a new shared temporary folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = files.make_folder(spark, new_temp_path(spark, "inbox"))

    def endpoint(self, down_after: int | None = None) -> FolderEndpoint:
        return FolderEndpoint(self.folder, down_after)

    def requests(self) -> DataFrame:
        """Return all fully received requests, including duplicates."""
        reader = self.spark.read.schema("request_id bigint, request_body string")
        return reader.json(self.folder).dropna()

    def records(self, report: Report) -> DataFrame:
        """Return the received records with their ``request_id``, after deduplicating requests."""
        count_fields = ", ".join(f"{name}: bigint" for name in report.counts)
        schema = f"array<struct<hoscode: string, visit_date: string, {count_fields}>>"
        bodies_df = get_latest_per_key(
            self.requests(), ["request_id"], ["request_body"]
        )
        return bodies_df.select(
            "request_id", F.inline(F.from_json("request_body", schema))
        )


def run_with_mock_receiver(
    spark: SparkSession, report: Report, job: Callable[[Endpoint], object]
) -> DataFrame:
    """Run a job against a mock receiver and return the received records."""
    receiver = MockReceiver(spark)
    job(receiver.endpoint())
    return receiver.records(report).drop("request_id")


def visit_type_sync(
    spark: SparkSession, source: Source, today: date = ANALYSIS_DAY
) -> DataFrame:
    """Compute, validate and deliver daily visit-type counts, and return the received records."""
    return run_with_mock_receiver(
        spark, VISIT_TYPE, partial(sync_report, spark, source, VISIT_TYPE, today)
    )


def remed_summary_sync(
    spark: SparkSession, source: Source, today: date = ANALYSIS_DAY
) -> DataFrame:
    """Sync 15 days of repeat-medication counts and return the received records."""
    return run_with_mock_receiver(
        spark, REMED, partial(sync_report, spark, source, REMED, today)
    )


def remed_by_facility_sync(
    spark: SparkSession, source: Source, today: date = ANALYSIS_DAY
) -> DataFrame:
    """Sync repeat-medication counts for all pooled facilities and return the received records."""
    job = partial(sync_report, spark, source, REMED, today, per_facility=True)
    return run_with_mock_receiver(spark, REMED, job)


def custom_query_sync(
    spark: SparkSession,
    source: Source,
    statements: Sequence[str] = TELEMEDICINE_STATEMENTS,
) -> DataFrame:
    """Sync a custom SQL result as the visit-type report and return the received records."""
    return run_with_mock_receiver(
        spark, VISIT_TYPE, partial(sync_statements, spark, source, statements)
    )


def resend_differences(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Send only corrections to the receiver's visit-type data and return the received records."""
    validated = validate_records(
        compute_corrections(open_tables(spark, source), period), VISIT_TYPE
    )
    return run_with_mock_receiver(spark, VISIT_TYPE, partial(publish, validated))


def startup_sync_run(
    spark: SparkSession, source: Source, today: date = ANALYSIS_DAY
) -> DataFrame:
    """Return the outcomes of both jobs against accepting, rejecting and unreachable receivers."""
    cached_compute = cache(
        partial(compute_report, open_tables(spark, source), today=today)
    )
    outcomes = []
    for receiver, response in MOCK_RESPONSES.items():
        destinations = {report.name: StubEndpoint(response) for report in REPORTS}
        for job in run_jobs(cached_compute, destinations):
            if job.records is None:
                raise job.error
            outcomes += [
                (receiver, job.report_name, job.records, job.status_code, job.exit_code)
            ]
    return create_literal_df(spark, outcomes, _JOB_OUTCOME_SCHEMA)


def dry_run_payloads(
    spark: SparkSession, source: Source, today: date = ANALYSIS_DAY
) -> DataFrame:
    """Preview each report as one JSON array without sending it; null if it fails validation.

    A report has at most one record per facility and day, regardless of the number of visits.
    """
    tables = open_tables(spark, source)
    return union_all(
        _preview_payloads(spark, compute_report(tables, report, today))
        for report in REPORTS
    )


def _preview_payloads(spark: SparkSession, validated: ValidatedRecords) -> DataFrame:
    if validated.problems or validated.size == 0:
        payload = None if validated.problems else "[]"
        bodies_df = create_literal_df(spark, [(payload,)], {"request_body": "string"})
    else:
        bodies_df = build_request_bodies(
            validated, validated.size, validated.report.indented_preview
        )
    return bodies_df.select(
        F.lit(validated.report.name).alias("report_name"),
        F.lit(validated.size).cast("bigint").alias("records"),
        F.col("request_body").alias("payload"),
    )


def resume_batch_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Deliver all valid batches across a simulated outage and return received totals per batch.

    The receiver goes down halfway through the first run. A second run sends only pending batches.
    """
    tables = open_tables(spark, source)
    batch_ids_df = filter_valid_batches(normalize_report_rows(spark, tables)).select(
        "batch_id"
    )
    min_id, max_id = (
        batch_ids_df.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
    )

    receiver = MockReceiver(spark)
    sender = BatchSender(spark, new_temp_path(spark, "courier"))
    with suppress(DeliveryError):
        sender.deliver(
            tables["report_rows"], receiver.endpoint(down_after=(min_id + max_id) // 2)
        )
    sender.deliver(tables["report_rows"], receiver.endpoint())
    received_df = receiver.records(VISIT_TYPE).selectExpr(
        "request_id AS batch_id", "1L AS records", *VISIT_TYPE.counts
    )
    return sum_by_key(received_df, ["batch_id"])
