"""Analyze delivery receipts: parse responses, classify outcomes and detect missed runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.json_reading import (
    integer_value,
    member,
    string_value,
    with_strict_json,
)
from visitflow.functions.text import is_missing
from visitflow.periods import (
    RESTATED_PERIOD,
    RUN_TIMES,
    Period,
    combine_date_time,
    date_literal,
)
from visitflow.reports import REPORTS
from visitflow.sources.tables import Source, open_tables


def has_success_status() -> Column:
    """Return whether an attempt received a 2xx status. Never null."""
    return F.col("status_code").between(200, 299).eqNullSafe(True)


def with_parsed_response(receipts_df: DataFrame) -> DataFrame:
    """Add ``body_kind`` and the fields parsed from each ``response_body``.

    A field with the wrong JSON type is null and does not affect the others.
    """
    response = F.col("_reply")
    body_kind = (
        F.when(is_missing(F.col("response_body")), "empty")
        .when(response.isNotNull(), "json")
        .otherwise("text")
    )
    return with_strict_json(receipts_df, "response_body", "_reply").select(
        *receipts_df.columns,
        body_kind.alias("body_kind"),
        integer_value(member(response, "$.code")).alias("reply_code"),
        string_value(member(response, "$.status")).alias("reply_status"),
        string_value(member(response, "$.message")).alias("reply_message"),
        integer_value(member(response, "$.data.affectedRows")).alias("affected_rows"),
        integer_value(member(response, "$.data.recordsProcessed")).alias(
            "records_processed"
        ),
    )


def attempt_outcome(strict: Column) -> Column:
    """Classify a parsed response as ``failed``, ``delivered`` or ``silent``.

    An attempt is ``silent`` if the receiver rejected it but the job's error policy ignores that.
    """
    rejected = ~has_success_status()
    failed = F.col("status_code").isNull() | (
        strict & (rejected | (F.col("body_kind") == "text"))
    )
    return (
        F.when(failed, "failed")
        .when(rejected | (F.col("reply_status") == "error"), "silent")
        .otherwise("delivered")
        .alias("outcome")
    )


def decode_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse logged responses into typed columns, tolerating empty, malformed or non-JSON bodies."""
    receipts_df = open_tables(spark, source)["post_receipts"]
    responses_df = receipts_df.select("receipt_id", "status_code", "response_body")
    return with_parsed_response(responses_df).drop("response_body").distinct()


def delivery_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivery attempts by outcome for each facility, report and day."""
    strict = F.col("report_name").isin(
        [report.name for report in REPORTS if report.strict]
    )
    sent_date = F.to_date("sent_at").alias("sent_date")
    outcomes = ("failed", "silent", "delivered")
    return (
        with_parsed_response(open_tables(spark, source)["post_receipts"])
        .select(
            "receipt_id", "hoscode", "report_name", sent_date, attempt_outcome(strict)
        )
        .distinct()
        .groupBy("hoscode", "report_name", "sent_date")
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def missed_sync_slots(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    grace: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Check each sender and report against the twice-daily schedule.

    A slot is ``served`` if an attempt within its ``grace`` period succeeded, ``failed`` if all such
    attempts were unsuccessful, and ``missed`` if there were none. ``longest_unserved`` is the
    maximum number of consecutive slots without a delivery.
    """
    num_slots = period.length * len(RUN_TIMES)

    def aggregate_slots(report_name: str) -> Column:
        slot = F.when(F.col("report_name") == report_name, F.col("slot"))
        return F.struct(
            F.lit(report_name).alias("report_name"),
            F.size(F.collect_set(slot)).alias("tried"),
            F.sort_array(F.collect_set(F.when(has_success_status(), slot))).alias(
                "served_slots"
            ),
        )

    # Add a sentinel slot at each end so that leading and trailing gaps are counted too.
    gap_lengths = F.zip_with(
        F.array_prepend("served_slots", -1),
        F.array_append("served_slots", num_slots),
        lambda prev_slot, next_slot: next_slot - prev_slot - 1,
    )
    return (
        open_tables(spark, source)["post_receipts"]
        .withColumn("slot", _slot_number(period, grace))
        .groupBy("sender_id")
        .agg(
            F.array(*(aggregate_slots(report.name) for report in REPORTS)).alias(
                "reports"
            )
        )
        .select("sender_id", F.inline("reports"))
        .select(
            "sender_id",
            "report_name",
            F.size("served_slots").alias("served"),
            (F.col("tried") - F.size("served_slots")).alias("failed"),
            (num_slots - F.col("tried")).alias("missed"),
            F.array_max(gap_lengths).alias("longest_unserved"),
        )
    )


def _slot_number(period: Period, grace: timedelta) -> Column:
    """Match an attempt to a same-day slot and return that slot's index within the period."""
    day = F.to_date("sent_at")
    slot_offset = F.datediff(day, date_literal(period.first)) * len(RUN_TIMES)
    candidates = []
    for run_index, run_time in enumerate(RUN_TIMES):
        delay = F.col("sent_at") - combine_date_time(day, run_time)
        candidates.append(
            F.when((delay >= timedelta()) & (delay < grace), slot_offset + run_index)
        )
    return F.when(period.contains("sent_at"), F.coalesce(*reversed(candidates)))
