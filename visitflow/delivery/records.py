"""Normalize loosely typed rows to a report's schema and reject invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from visitflow.functions.text import count_from_text, is_missing
from visitflow.reports import REPORT_KEY, VISIT_TYPE, Report
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize


class InvalidRecords(ValueError):
    """Raised when a report has invalid records. No part of the report is sent or stored."""


def normalize(df: DataFrame, report: Report, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, the report's columns and any validation error as ``problem``.

    Other columns are dropped. Keys are cast to strings and otherwise unchanged. Counts are
    truncated toward zero; a missing, null or empty count is 0. ``problem`` is ``missing_key`` for a
    null or empty key, else ``bad_count`` for a count that cannot be parsed.
    """
    fields = {field.name.lower(): field for field in df.schema}
    keys = [_cast_key(fields.get(name)).alias(name) for name in REPORT_KEY]
    counts = [_cast_count(fields.get(name)).alias(name) for name in report.counts]
    has_missing_key = is_missing(F.col("hoscode")) | is_missing(F.col("visit_date"))
    has_bad_count = F.expr(" OR ".join(f"{name} IS NULL" for name in report.counts))
    validation_error = F.when(has_missing_key, "missing_key").when(
        has_bad_count, "bad_count"
    )
    return df.select(*passthrough_cols, *keys, *counts).withColumn(
        "problem", validation_error
    )


def _cast_key(field: StructField | None) -> Column:
    return (F.lit(None) if field is None else F.col(field.name)).cast("string")


def _cast_count(field: StructField | None) -> Column:
    if field is None:
        return F.lit(0).cast("bigint")
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return count_from_text(value)
    return F.when(value.isNull(), 0).otherwise(value.try_cast("bigint"))


@dataclass(frozen=True)
class ValidatedRecords:
    """A report's records and row counts, materialized so they cannot change after validation."""

    report: Report
    records: DataFrame
    size: int
    problems: dict[str, int]

    def valid_records(self) -> DataFrame:
        """Return the records, or raise :class:`InvalidRecords` if any failed validation."""
        if self.problems:
            details = ", ".join(
                f"{n} with {error}" for error, n in sorted(self.problems.items())
            )
            raise InvalidRecords(
                f"the {self.report.name} report has invalid records: {details}"
            )
        return self.records


def validate_records(df: DataFrame, report: Report) -> ValidatedRecords:
    """Normalize, materialize and validate a whole report before any of it is sent or stored."""
    records_df = materialize(normalize(df, report))
    row_counts = dict(records_df.groupBy("problem").count().collect())
    error_counts = {error: count for error, count in row_counts.items() if error}
    return ValidatedRecords(
        report, records_df.drop("problem"), sum(row_counts.values()), error_counts
    )


def normalize_report_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize rows submitted by senders to the delivery schema and flag invalid ones."""
    return normalize(
        open_tables(spark, source)["report_rows"], VISIT_TYPE, "row_id", "batch_id"
    )
