"""Streaming job for the report receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.frames import union_all
from visitflow.operators.keyed import last_row_by
from visitflow.receiver.loads import quarantine_table, set_aside
from visitflow.receiver.validation import (
    RECORD_ORDER,
    filter_accepted_records,
    validate_records,
)
from visitflow.reports import REPORT_KEY, VISIT_TYPE
from visitflow.sinks.stored_table import StoredTable, report_table
from visitflow.streaming.job import StreamJob
from visitflow.workspace import materialize


class ReceiverJob(StreamJob):
    """Validates requests and upserts their records. Older records never overwrite newer ones."""

    @property
    def table(self) -> StoredTable:
        return report_table(self.spark, f"{self.target}/visit_types")

    def stream(self) -> DataFrame:
        return self.arriving("api_requests").filter(
            F.col("report_name") == VISIT_TYPE.name
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        validated_df = materialize(
            validate_records(self.tables.replacing(api_requests=batch_df), VISIT_TYPE)
        )
        quarantine_table(self.spark, self.target).append(
            set_aside(validated_df), batch_id
        )
        accepted_df = filter_accepted_records(validated_df, VISIT_TYPE).withColumns(
            {"times_received": F.lit(1), "first_received_at": F.col("received_at")}
        )
        self.table.merge(_merge_records(accepted_df), _merge_records, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *VISIT_TYPE.columns, "request_id", "times_received", "first_received_at"
        )


def _merge_records(*frames: DataFrame) -> DataFrame:
    """Return the latest record per key, with its receive count and earliest receive time."""
    return (
        union_all(frames)
        .groupBy(*REPORT_KEY)
        .agg(
            last_row_by(RECORD_ORDER, VISIT_TYPE.counts).alias("last"),
            F.sum("times_received").alias("times_received"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(*REPORT_KEY, "last.*", "times_received", "first_received_at")
    )


def stream_receive_visit_types(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the receiver's visit-type table with all available requests."""
    return ReceiverJob(spark, source, target).catch_up()
