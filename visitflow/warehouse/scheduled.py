"""Scheduled refresh of both stored reports, run twice a day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.frames import create_literal_df, union_all
from visitflow.periods import TIME_ZONE, Clock, local_now, real_clock
from visitflow.reports import REPORT_KEY, REPORTS
from visitflow.sinks.stored_table import StoredTable, partition_by_month, report_table
from visitflow.sources.tables import Source, open_tables
from visitflow.warehouse.summaries import refresh_report

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = {
    "report_name": "string",
    "run_at": "timestamp_ntz",
    "error": "string",
}
_STORED_REPORTS_SCHEMA = {
    **dict.fromkeys(["report_name", *REPORT_KEY], "string"),
    **{count_column: "bigint" for report in REPORTS for count_column in report.counts},
    "refreshed_at": "timestamp_ntz",
}


def refresh_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    time_zone: str = TIME_ZONE,
    clock: Clock = real_clock,
) -> dict[str, Exception]:
    """Recompute ``<target>/<report>`` for both reports as of now, and return failures by name.

    The clock is read once per call. The source needs only the report columns. A failed report
    writes nothing and does not block the other; each outcome is logged in :func:`run_log_table`.
    """
    tables = open_tables(spark, source)
    run_at = local_now(time_zone, clock)
    failures = {}
    for report in REPORTS:
        error_text = None
        try:
            refresh_report(spark, tables, report, run_at, f"{target}/{report.name}")
            log.info("%s: refreshed", report.name)
        except Exception as error:
            failures[report.name], error_text = (
                error,
                f"{type(error).__name__}: {error}",
            )
            log.error("%s: failed: %s", report.name, error)
        entry = (report.name, run_at.isoformat(), error_text)
        run_log_table(spark, target).upsert(
            create_literal_df(spark, [entry], _RUN_LOG_SCHEMA)
        )
    return failures


def run_log_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the run log: one row per report and finished run, with a null ``error`` on success."""
    return StoredTable(
        spark, f"{target}/runs", ["report_name", "run_at"], partition_by_month("run_at")
    )


def read_stored_reports(spark: SparkSession, target: str) -> DataFrame:
    """Return the union of both stored reports, each with nulls in the other's count columns."""
    empty_df = create_literal_df(
        spark, [[None] * len(_STORED_REPORTS_SCHEMA)], _STORED_REPORTS_SCHEMA
    ).limit(0)
    tables = {
        report.name: report_table(spark, f"{target}/{report.name}")
        for report in REPORTS
    }
    report_dfs = [
        table.read().withColumn("report_name", F.lit(name))
        for name, table in tables.items()
        if table.exists()
    ]
    return union_all([empty_df, *report_dfs])
