"""Serialize a validated report into JSON arrays, then preview or POST them."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.delivery.receipts import attempt_outcome, with_parsed_response
from visitflow.delivery.records import ValidatedRecords
from visitflow.functions.json_writing import (
    indented_json_object,
    json_array_agg,
    json_object,
)
from visitflow.reports import Report
from visitflow.sinks.endpoints import (
    DEFAULT_TIMEOUT,
    Endpoint,
    Response,
    as_endpoint,
    post_requests,
)
from visitflow.workspace import materialize

log = logging.getLogger(__name__)

# About 1 MB of JSON per request.
RECORDS_PER_REQUEST = 10_000
_REQUESTS_PER_TASK = 16


@dataclass(frozen=True)
class ResponseSummary:
    """The request count and first response body for one outcome and status code.

    ``body`` is decoded JSON for a strict report, and otherwise the raw text or connection error.
    """

    outcome: str
    status_code: int | None
    requests: int
    body: Any


class DeliveryError(RuntimeError):
    """Raised when the receiver is unreachable or rejects a request."""

    def __init__(self, message: str, status_code: int | None = None) -> None:
        super().__init__(message)
        self.status_code = status_code


@dataclass(frozen=True)
class DeliveryResult:
    """A report's request bodies and, if any were sent, the response summaries."""

    records: int
    requests: DataFrame
    answers: tuple[ResponseSummary, ...] = ()

    @property
    def status_code(self) -> int | None:
        """The highest status code received, so that a success never masks a rejection."""
        return max((summary.status_code for summary in self.answers), default=None)


def build_request_bodies(
    checked: ValidatedRecords,
    records_per_request: int = RECORDS_PER_REQUEST,
    indented: bool = False,
) -> DataFrame:
    """Split a valid report into JSON arrays of sorted records, keyed by ``request_id``.

    Records are range-partitioned and sorted so that each task handles a few requests.
    """
    if records_per_request < 1:
        raise ValueError("a request must have room for at least one record")
    report = checked.report
    records_df = checked.valid_records()
    num_partitions = checked.size // (records_per_request * _REQUESTS_PER_TASK) + 1
    partitioned_df = records_df.repartitionByRange(num_partitions, *report.order())
    encode = indented_json_object if indented else json_object
    body = json_array_agg(encode(report.columns), F.col("position"), indented)
    return (
        partitioned_df.sortWithinPartitions(report.order())
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy(F.expr(f"position div {records_per_request}").alias("request_id"))
        .agg(body.alias("request_body"))
    )


def publish(
    checked: ValidatedRecords,
    destination: Endpoint | str | None,
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
    records_per_request: int = RECORDS_PER_REQUEST,
    connections: int = 1,
) -> DeliveryResult:
    """POST a report, or only return its request bodies in a dry run.

    Nothing is sent if the report is empty or has invalid records. Requests are sent sequentially
    and in order, and a strict report fails fast on the first rejection. A request may be delivered
    twice, which is safe because the receiver upserts by key.

    Multiple ``connections`` send concurrently, without the ordering and fail-fast guarantees.
    """
    report = checked.report
    requests_df = build_request_bodies(
        checked, records_per_request, dry_run and report.indented_preview
    )
    if dry_run or checked.size == 0:
        log.info("%s: %d records, nothing sent", report.name, checked.size)
        return DeliveryResult(checked.size, requests_df)

    bucketed_df = requests_df.withColumn(
        "lane", F.pmod(F.hash("request_id"), F.lit(connections**2))
    )
    should_continue = Response.is_acceptance if report.strict else None
    endpoint = as_endpoint(destination)
    receipts_df = materialize(
        post_requests(bucketed_df, endpoint, timeout, connections, should_continue)
    )
    summaries = _summarize_responses(receipts_df, report)
    for summary in summaries:
        level = logging.INFO if summary.outcome == "delivered" else logging.WARNING
        log.log(level, "%s: %s", report.name, summary)
    if failure := next(
        (summary for summary in summaries if summary.outcome == "failed"), None
    ):
        status = failure.status_code
        reason = "no connection" if status is None else f"status {status}"
        raise DeliveryError(
            f"the {report.name} report got {reason}: {failure.body}", status
        )
    return DeliveryResult(checked.size, requests_df, summaries)


def _summarize_responses(
    receipts_df: DataFrame, report: Report
) -> tuple[ResponseSummary, ...]:
    text = F.coalesce("response_body", "error").alias("text")
    groups = (
        with_parsed_response(receipts_df)
        .groupBy(attempt_outcome(F.lit(report.strict)), "status_code")
        .agg(F.count("*"), F.min_by(F.struct("body_kind", text), "request_id"))
        .collect()
    )
    summaries = []
    for outcome, status_code, request_count, (body_kind, body) in groups:
        if report.strict and status_code is not None and body_kind != "text":
            body = json.loads(body or "null")
        summaries.append(ResponseSummary(outcome, status_code, request_count, body))
    return tuple(summaries)
