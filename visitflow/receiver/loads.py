"""Load posted requests into the receiver's tables.

Each stored row tracks its source record and is only overwritten by a later record. Loads are
therefore idempotent and can be restarted or run out of order with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.frames import union_all
from visitflow.operators.keyed import get_latest_per_key
from visitflow.operators.versions import build_change_history
from visitflow.receiver.validation import (
    RECORD_ORDER,
    filter_accepted_records,
    is_accepted,
    validate_records,
)
from visitflow.reports import REPORT_KEY, REPORTS, VISIT_TYPE, Report
from visitflow.sinks.stored_table import StoredTable, partition_by_month, report_table
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize, new_temp_path, scratch_scope

_QUARANTINE_COLUMNS = (*RECORD_ORDER, "verdict", "request_rejected", "content")
_ORIGIN_TYPE = "struct<received_at: timestamp_ntz, request_id: bigint, record_no: int>"


def quarantine_table(spark: SparkSession, base_path: str) -> StoredTable:
    """Return the table of rejected and skipped records, one row each with verdict and content."""
    key_cols = ("request_id", "record_no")
    return StoredTable(
        spark, f"{base_path}/quarantine", key_cols, partition_by_month("received_at")
    )


def set_aside(validated: DataFrame) -> DataFrame:
    """Select the rejected and skipped records to quarantine."""
    return validated.filter(~is_accepted()).select(*_QUARANTINE_COLUMNS)


def receive_visit_types(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the posted visit-type records into ``<target>/visit_types`` and return that table.

    A record overwrites the entire row for its facility and day. Rejected and skipped records are
    written to ``<target>/quarantine``.
    """
    target = target or new_temp_path(spark, "receiver")
    table = report_table(spark, f"{target}/visit_types")

    def keep_latest(*dfs: DataFrame) -> DataFrame:
        return get_latest_per_key(union_all(dfs), REPORT_KEY, RECORD_ORDER)

    with scratch_scope(spark):
        validated = materialize(
            validate_records(open_tables(spark, source), VISIT_TYPE)
        )
        quarantine_table(spark, target).insert_new(set_aside(validated))
        table.merge(
            keep_latest(filter_accepted_records(validated, VISIT_TYPE)), keep_latest
        )
    return table.read().select(*VISIT_TYPE.columns, "request_id")


def validate_payload_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return a verdict for every posted record of both reports, as feedback for senders.

    Records whose verdict is not ``ok`` are written with their content to ``<target>/quarantine``.
    """
    tables = open_tables(spark, source)
    validated = materialize(
        union_all(
            validate_records(tables, report).select(*_QUARANTINE_COLUMNS)
            for report in REPORTS
        )
    )
    invalid = validated.filter(F.col("verdict") != "ok")
    quarantine_table(spark, target or new_temp_path(spark, "receiver")).insert_new(
        invalid
    )
    return validated.select("request_id", "record_no", "verdict", "request_rejected")


def receive_both_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reports: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Merge the reports sequentially into one table keyed by facility and day, and return it.

    Each report updates only its own columns, which stay null until it has a record for that key.
    """
    tables = open_tables(spark, source)
    table = report_table(spark, target or new_temp_path(spark, "dashboard"))
    for report in reports:
        accepted = filter_accepted_records(validate_records(tables, report), report)
        updates = _merge_latest_reports(_to_dashboard_rows(accepted, report))
        table.merge(updates, _merge_latest_reports)
    return table.read().drop(*map(_origin, REPORTS))


def _origin(report: Report) -> str:
    """Return the name of the lineage column identifying the source record of a report's counts."""
    return f"{report.name}_origin"


def _to_dashboard_rows(accepted: DataFrame, source_report: Report) -> DataFrame:
    columns = {
        _origin(source_report): F.struct(*RECORD_ORDER),
        "updated_at": F.col("received_at"),
    }
    for report in REPORTS:
        if report.name != source_report.name:
            columns[_origin(report)] = F.lit(None).cast(_ORIGIN_TYPE)
            columns |= dict.fromkeys(report.counts, F.lit(None).cast("bigint"))
    return accepted.withColumns(columns)


def _merge_latest_reports(*frames: DataFrame) -> DataFrame:
    counts = [
        F.max_by(name, _origin(report)).alias(name)
        for report in REPORTS
        for name in report.counts
    ]
    audit_cols = [
        F.max(name).alias(name) for name in ("updated_at", *map(_origin, REPORTS))
    ]
    return union_all(frames).groupBy(*REPORT_KEY).agg(*counts, *audit_cols)


def restatement_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of received counts per facility and day, which upserts lose.

    Each record that changes a count starts a new version, valid until the next version starts.
    """
    accepted = filter_accepted_records(
        validate_records(open_tables(spark, source), VISIT_TYPE), VISIT_TYPE
    )
    history = report_table(spark, target or new_temp_path(spark, "restatements"))
    with scratch_scope(spark):
        record_log = materialize(accepted)
        versions = build_change_history(
            record_log, REPORT_KEY, RECORD_ORDER, VISIT_TYPE.counts
        )
        valid_from = F.col("received_at").alias("valid_from")
        history.replace(
            versions.select(
                *REPORT_KEY,
                "version_no",
                *VISIT_TYPE.counts,
                "request_id",
                valid_from,
                "valid_to",
            )
        )
    return history.read()
