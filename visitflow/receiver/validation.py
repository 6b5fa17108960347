"""Parse request bodies into records and validate each record.

An entire request is rejected if its body is not a single JSON object or a non-empty array
(``invalid_body``), or if any record is missing its key (``missing_key``). Otherwise, individual
records are skipped for a ``bad_date``, an ``unknown_facility`` or a ``bad_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.json_reading import (
    array_elements,
    is_absent,
    string_value,
    truncated_number,
    with_strict_json,
)
from visitflow.functions.text import day_from_text, is_missing
from visitflow.operators.frames import spread
from visitflow.operators.keyed import get_latest_per_key
from visitflow.reports import REPORT_KEY, VISIT_TYPE, Report
from visitflow.sources.tables import Tables

# Deduplication order: for each key, the record that sorts last by these columns is kept.
RECORD_ORDER = ("received_at", "request_id", "record_no")
COUNT_LIMIT = 10**12


def validate_records(tables: Tables, report: Report) -> DataFrame:
    """Validate the report's requests and return one row per record.

    An invalid body yields one row with ``record_no`` 0. Each row has the record's key, counts,
    ``verdict`` and ``request_rejected`` flag, plus its ``content`` as text if it is not accepted.
    Request-level checks run before the body is exploded, so validation needs no shuffle.
    """
    record = F.col("record")
    parsed = _explode_requests(tables["api_requests"], report).withColumns(
        {name: string_value(record[name]) for name in REPORT_KEY}
        | {name: _count(record[name]) for name in report.counts}
    )
    registry = tables.registry().select("hoscode", F.lit(True).alias("registered"))
    verdict = (
        F.when(F.col("record_no") == 0, "invalid_body")
        .when(
            F.col("request_rejected") & _is_missing_key(F.col("element")), "missing_key"
        )
        .when(day_from_text(F.col("visit_date")).isNull(), "bad_date")
        .when(F.col("registered").isNull(), "unknown_facility")
        .when(report.total().isNull(), "bad_count")
        .otherwise("ok")
    )
    content = F.when(~is_accepted(), F.coalesce(F.to_json("element"), "invalid_text"))
    return (
        parsed.join(registry, "hoscode", "left")
        .withColumn("verdict", verdict)
        .withColumn("content", content)
        .select(
            *RECORD_ORDER, *report.columns, "verdict", "request_rejected", "content"
        )
    )


def is_accepted() -> Column:
    """Return a predicate matching records that passed validation in a non-rejected request."""
    return (F.col("verdict") == "ok") & ~F.col("request_rejected")


def filter_accepted_records(validated: DataFrame, report: Report) -> DataFrame:
    """Return the accepted records with their report and ordering columns."""
    return validated.filter(is_accepted()).select(*report.columns, *RECORD_ORDER)


def get_received_counts(tables: Tables, report: Report = VISIT_TYPE) -> DataFrame:
    """Return the receiver's current state: the latest accepted record per key in the full log."""
    accepted = filter_accepted_records(validate_records(tables, report), report)
    return get_latest_per_key(accepted, REPORT_KEY, RECORD_ORDER).select(
        *report.columns
    )


def _explode_requests(requests: DataFrame, report: Report) -> DataFrame:
    """Explode bodies into one row per ``element``, with its report fields in a ``record`` struct."""
    report_requests = spread(requests.filter(F.col("report_name") == report.name))
    body = F.col("body")
    is_object = body.isNotNull() & F.col("request_body").rlike(r"\A\s*\{")
    has_records = (F.size("elements") > 0).eqNullSafe(True)
    fields_ddl = ", ".join(f"{name}: variant" for name in report.columns)
    return (
        with_strict_json(report_requests, "request_body", "body")
        .withColumn(
            "elements", F.when(is_object, F.array(body)).otherwise(array_elements(body))
        )
        .select(
            "received_at",
            "request_id",
            "elements",
            (~has_records | F.exists("elements", _is_missing_key)).alias(
                "request_rejected"
            ),
            F.when(~has_records, F.col("request_body")).alias("invalid_text"),
        )
        .select("*", F.posexplode_outer("elements").alias("position", "element"))
        .withColumn("record_no", F.coalesce(F.col("position") + 1, F.lit(0)))
        .withColumn(
            "record", F.try_variant_get("element", "$", f"struct<{fields_ddl}>")
        )
    )


def _is_missing_key(element: Column) -> Column:
    hoscode, visit_date = (
        F.try_variant_get(element, f"$.{name}", "string") for name in REPORT_KEY
    )
    return is_missing(hoscode) | is_missing(visit_date)


def _count(value: Column) -> Column:
    """Parse a count, returning 0 if absent and null if not a JSON number within ``COUNT_LIMIT``."""
    number = truncated_number(value)
    within_limit = (number > -COUNT_LIMIT) & (number < COUNT_LIMIT)
    return F.when(is_absent(value), 0).when(within_limit, number)
