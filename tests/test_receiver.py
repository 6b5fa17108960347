"""Tests for request validation and receiver table loads. The malformed bodies are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.building import HOME_FACILITY_CODE, write_tables
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows
from visitflow.delivery.publishing import build_request_bodies
from visitflow.delivery.records import validate_records
from visitflow.periods import REPORTED_PERIOD
from visitflow.receiver.loads import (
    quarantine_table,
    receive_both_reports,
    receive_visit_types,
    validate_payload_records,
)
from visitflow.receiver.monitoring import compute_corrections
from visitflow.receiver.receiver_sql import BOTH_REPORTS, RECEIVED_VISIT_TYPES
from visitflow.reports import REMED, VISIT_TYPE
from visitflow.sources.tables import open_tables


def record(day: int = 1, **fields) -> dict:
    return {"hoscode": HOME_FACILITY_CODE, "visit_date": f"2026-04-{day:02}", **fields}


def write_api_requests(output_dir, *bodies) -> str:
    requests = [
        {
            "report_name": "visit_type",
            "received_at": datetime(2026, 5, 1),
            "request_body": body if isinstance(body, str) else json.dumps(body),
        }
        for body in bodies
    ]
    registry = [{"hospcode": HOME_FACILITY_CODE}, {"hospcode": "7"}]
    return write_tables(output_dir, api_requests=requests, hospital=registry)


def test_upsert_replaces_whole_row_and_defaults_missing_counts_to_zero(spark, tmp_path):
    source = write_api_requests(
        tmp_path,
        [
            record(1, visit_type_2=10, visit_type_3=5),
            record(2, visit_type_2=1),
            record(2),
        ],
        record(1, visit_type_5=2.9, visit_type_3=None),
        [record(1, visit_type_2=99), {"hoscode": HOME_FACILITY_CODE}],
        json.dumps(record(3, visit_type_2=1)).replace("}", ', "visit_type_2": 8}'),
    )
    assert sorted(as_tuples(receive_visit_types(spark, source))) == [
        (HOME_FACILITY_CODE, "2026-04-01", 0, 0, 2, 2),
        (HOME_FACILITY_CODE, "2026-04-02", 0, 0, 0, 1),
        (HOME_FACILITY_CODE, "2026-04-03", 8, 0, 0, 4),
    ]


@pytest.mark.parametrize(
    ("job", "bystanders"),
    [(validate_payload_records, []), (receive_visit_types, [("ok", True, record())])],
)
def test_invalid_records_are_quarantined_with_verdict_and_content(
    spark, tmp_path, job, bystanders
):
    invalid_records = [record(31), record(hoscode=7), record(visit_type_2="3")]
    source = write_api_requests(
        tmp_path / "in", "[] ", [record(), "ping"], [record(), *invalid_records]
    )
    job(spark, source, str(tmp_path))
    quarantined_rows = (
        quarantine_table(spark, str(tmp_path))
        .read()
        .sort("request_id", "record_no")
        .collect()
    )
    assert [
        (row.verdict, row.request_rejected, json.loads(row.content))
        for row in quarantined_rows
    ] == [
        ("invalid_body", True, []),
        *bystanders,
        ("missing_key", True, "ping"),
        ("bad_date", False, invalid_records[0]),
        ("unknown_facility", False, invalid_records[1]),
        ("bad_count", False, invalid_records[2]),
    ]


def test_overlapping_out_of_order_loads_match_single_load(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    target = str(tmp_path / "in parts")
    for predicate in ("received_at >= '2026-05-01'", "received_at < '2026-05-02'"):
        batch_tables = tables.replacing(
            api_requests=tables["api_requests"].filter(predicate)
        )
        stored_df = receive_visit_types(spark, batch_tables, target)
    assert_matches_sql(stored_df, awkward, RECEIVED_VISIT_TYPES)

    receive_visit_types(spark, tables, str(tmp_path / "at once"))
    expected_df = quarantine_table(spark, str(tmp_path / "at once")).read()
    assert_same_rows(quarantine_table(spark, target).read(), as_tuples(expected_df))


def test_reports_merge_into_dashboard_in_any_order(spark, awkward, tmp_path):
    remed_only_df = receive_both_reports(spark, awkward, str(tmp_path), [REMED])
    assert as_tuples(remed_only_df.select(*VISIT_TYPE.counts).distinct()) == [
        (None, None, None)
    ]
    merged_df = receive_both_reports(spark, awkward, str(tmp_path), [VISIT_TYPE, REMED])
    assert_matches_sql(merged_df, awkward, BOTH_REPORTS)


def test_receiving_corrections_resolves_all_differences(spark, awkward):
    tables = open_tables(spark, awkward)
    validated_records = validate_records(
        compute_corrections(tables, REPORTED_PERIOD), VISIT_TYPE
    )
    resent_df = build_request_bodies(validated_records).selectExpr(
        "*", "'visit_type' AS report_name", "TIMESTAMP_NTZ '2027-01-01' AS received_at"
    )
    corrected_tables = tables.replacing(
        api_requests=tables["api_requests"].unionByName(resent_df)
    )
    assert (
        validated_records.size > 0
        and compute_corrections(corrected_tables, REPORTED_PERIOD).isEmpty()
    )
