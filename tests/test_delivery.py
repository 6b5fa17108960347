"""Tests for report validation, serialization and delivery. No ports are opened; URLs are fake."""

from __future__ import annotations

import io
import json
import logging
import os
import socket
import subprocess
import sys
from contextlib import closing
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext, cloudpickle

from tests.building import (
    HOME_FACILITY_CODE,
    TODAY,
    PowerCut,
    make_dataframe,
    power_cut,
    write_tables,
)
from tests.comparing import as_tuples, assert_same_rows
from visitflow.delivery.batches import BatchSender, encode_batch_payloads
from visitflow.delivery.export import export_json_lines
from visitflow.delivery.publishing import ResponseSummary, DeliveryError, publish
from visitflow.delivery.records import InvalidRecords, validate_records, normalize
from visitflow.delivery.rehearsals import (
    MockReceiver,
    dry_run_payloads,
    startup_sync_run,
)
from visitflow.delivery.sync import sync_all, sync_report, sync_statements
from visitflow.reports import REMED, VISIT_TYPE
from visitflow.sinks.endpoints import (
    Endpoint,
    StubEndpoint,
    FolderEndpoint,
    HttpEndpoint,
    Response,
)
from visitflow.sources.statements import run_statements
from visitflow.sources.tables import open_tables

UNREACHABLE_ENDPOINT = StubEndpoint(None)


def make_validated_records(spark, report, *keys):
    return validate_records(
        make_dataframe(spark, keys, "hoscode string, visit_date string"), report
    )


def read_sorted_lines(output_dir: Path) -> list[str]:
    contents = (part.read_text(encoding="utf-8") for part in output_dir.glob("part-*"))
    return sorted(line for text in contents for line in text.split("\n") if line)


def test_normalize_casts_columns_to_report_schema(spark):
    df = make_dataframe(
        spark,
        [(42, TODAY, Decimal("2.9"), -1.5, "x"), (42, TODAY, None, float("nan"), "x")],
        "HOSCODE int, visit_date date, visit_type_2 decimal(5,1), visit_type_3 double, note string",
    )
    assert as_tuples(normalize(df, VISIT_TYPE)) == [
        ("42", "2026-05-02", 2, -1, 0, None),
        ("42", "2026-05-02", 0, None, 0, "bad_count"),
    ]


@pytest.mark.parametrize(
    "bad_key", [(None, "2026-05-01"), ("", "2026-05-01"), (HOME_FACILITY_CODE, "")]
)
def test_single_invalid_record_blocks_entire_delivery(spark, bad_key):
    receiver = MockReceiver(spark)
    with pytest.raises(InvalidRecords, match="1 with missing_key"):
        publish(
            make_validated_records(
                spark, VISIT_TYPE, (HOME_FACILITY_CODE, "2026-05-02"), bad_key
            ),
            receiver.endpoint(),
        )
    assert receiver.requests().isEmpty()


def test_sends_nothing_for_empty_input_or_dry_run(spark, empty):
    assert (
        publish(
            make_validated_records(spark, VISIT_TYPE), UNREACHABLE_ENDPOINT
        ).status_code
        is None
    )
    preview = sync_report(
        spark, empty, REMED, TODAY, UNREACHABLE_ENDPOINT, dry_run=True
    )
    ((_, body),) = as_tuples(preview.requests)
    assert body == json.dumps(json.loads(body), indent=2)
    visit_dates = [record["visit_date"] for record in json.loads(body)]
    assert len(visit_dates) == 15 and visit_dates == sorted(visit_dates, reverse=True)


def test_publish_rejects_missing_or_non_http_url(spark):
    records = make_validated_records(
        spark, VISIT_TYPE, (HOME_FACILITY_CODE, "2026-05-02")
    )
    for destination in (None, "file:///made/up"):
        with pytest.raises(ValueError):
            publish(records, destination)


class RecordingReceiver:
    """Log requests to one file in arrival order, with optional response overrides by request ID."""

    def __init__(
        self, log_dir: Path, response_overrides: dict[int, Response] | None = None
    ) -> None:
        self.path = path = log_dir / "logbook"

        class RecordingEndpoint(Endpoint):
            def post(self, request_id, body, timeout):
                with path.open("ab") as log_file:
                    log_file.write(b"[%d, %s]\n" % (request_id, body))
                return (response_overrides or {}).get(request_id, Response(200, ""))

        self.endpoint = RecordingEndpoint()

    def requests(self) -> list[list]:
        return [json.loads(line) for line in self.path.read_bytes().splitlines()]

    def ids(self) -> list[int]:
        return [request_id for request_id, _ in self.requests()]


MANY_KEYS = [
    (code, f"2026-04-{day:02}") for day in range(30, 0, -1) for code in ("ก", "b", "B")
]


@pytest.mark.parametrize("per_request", [2, 7, 1000])
def test_records_are_sent_in_order_within_request_size_limit(
    spark, tmp_path, per_request
):
    receiver = RecordingReceiver(tmp_path)
    records = make_validated_records(spark, VISIT_TYPE, *MANY_KEYS)
    publish(records, receiver.endpoint, records_per_request=per_request)
    bodies = [body for _, body in receiver.requests()]
    assert [(r["hoscode"], r["visit_date"]) for body in bodies for r in body] == sorted(
        MANY_KEYS
    )
    assert max(map(len, bodies)) == min(per_request, len(MANY_KEYS))


@pytest.mark.parametrize("refusal", [Response(400, "{}"), Response(200, "NaN")])
def test_strict_report_stops_after_failed_request(spark, tmp_path, refusal):
    receiver = RecordingReceiver(tmp_path, {2: refusal})
    with pytest.raises(DeliveryError):
        publish(
            make_validated_records(spark, VISIT_TYPE, *MANY_KEYS),
            receiver.endpoint,
            records_per_request=15,
        )
    assert receiver.ids() == [0, 1, 2]


@pytest.mark.parametrize("connections", [1, 3])
def test_lenient_report_continues_after_failed_request(spark, tmp_path, connections):
    receiver = RecordingReceiver(tmp_path, {2: Response(400, "")})
    records = make_validated_records(spark, REMED, *MANY_KEYS)
    delivery = publish(
        records, receiver.endpoint, records_per_request=15, connections=connections
    )
    assert sorted(receiver.ids()) == [0, 1, 2, 3, 4, 5] and delivery.status_code == 400


@pytest.mark.parametrize(
    ("report", "reply", "answer"),
    [
        (
            VISIT_TYPE,
            Response(200, '{"code": 200}'),
            ResponseSummary("delivered", 200, 1, {"code": 200}),
        ),
        (VISIT_TYPE, Response(204, ""), ResponseSummary("delivered", 204, 1, None)),
        (
            REMED,
            Response(200, '{"code": 200}'),
            ResponseSummary("delivered", 200, 1, '{"code": 200}'),
        ),
        (
            REMED,
            Response(200, "<html>"),
            ResponseSummary("delivered", 200, 1, "<html>"),
        ),
        (REMED, Response(500, "down"), ResponseSummary("silent", 500, 1, "down")),
    ],
)
def test_non_fatal_responses_are_returned_in_summary(spark, report, reply, answer):
    delivery = publish(
        make_validated_records(spark, report, (HOME_FACILITY_CODE, "2026-05-02")),
        StubEndpoint(reply),
    )
    assert delivery.answers == (answer,)


@pytest.mark.parametrize(
    ("report", "reply", "message"),
    [
        (VISIT_TYPE, Response(400, "no thanks"), "status 400: no thanks"),
        (VISIT_TYPE, Response(200, "<html>"), "status 200: <html>"),
        (VISIT_TYPE, None, "no connection"),
        (REMED, None, "no connection"),
    ],
)
def test_fatal_responses_and_connection_failures_raise(spark, report, reply, message):
    with pytest.raises(DeliveryError, match=message):
        publish(
            make_validated_records(spark, report, (HOME_FACILITY_CODE, "2026-05-02")),
            StubEndpoint(reply),
        )


@pytest.mark.parametrize("status", [200, 302, 400])
def test_http_posts_utf8_json_and_returns_any_status(monkeypatch, status):
    mock_socket = Mock()
    raw_response = f"HTTP/1.1 {status} X\r\nLocation: /elsewhere\r\n\r\nรับ"
    mock_socket.makefile.return_value = io.BytesIO(raw_response.encode())
    mock_connect = Mock(return_value=mock_socket)
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    monkeypatch.setenv("no_proxy", "*")

    response = HttpEndpoint("http://receiver.invalid/counts").post(
        7, '["ก"]'.encode(), timeout=5
    )
    raw_request = b"".join(
        call.args[0] for call in mock_socket.sendall.call_args_list
    ).decode()
    assert response == Response(status, "รับ")
    assert mock_connect.call_args.args[:2] == (("receiver.invalid", 80), 5)
    assert raw_request.startswith("POST /counts ") and raw_request.endswith(
        '\r\n\r\n["ก"]'
    )
    assert "Content-Type: application/json\r\n" in raw_request


def test_folder_endpoint_writes_to_path_with_special_characters(tmp_path):
    with closing(FolderEndpoint(f"file:{tmp_path}/100% ก")) as endpoint:
        assert endpoint.post(7, b"[1]", timeout=1).status_code == 200
    (request_file,) = (tmp_path / "100% ก").iterdir()
    assert json.loads(request_file.read_text()) == {
        "request_id": 7,
        "request_body": "[1]",
    }


def test_pickled_endpoint_works_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).post(1, b'[]', 1).status_code)"
    pickled = cloudpickle.dumps(StubEndpoint(Response(201, "")))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert int(stdout) == 201


def test_sync_all_continues_after_first_report_fails_to_compute(spark, empty, caplog):
    tables = open_tables(spark, empty).replacing(ovst=spark.range(1))
    destinations = dict.fromkeys(
        ["visit_type", "remed"], StubEndpoint(Response(200, ""))
    )
    with caplog.at_level(logging.INFO, "visitflow.delivery.sync"):
        runs = sync_all(spark, tables, TODAY, destinations)
    assert "vstdate" in str(runs[0].error)
    assert [
        (run.report_name, run.records, run.status_code, run.exit_code) for run in runs
    ] == [
        ("visit_type", None, None, 1),
        ("remed", 15, 200, 0),
    ]
    events = [
        r.getMessage().split(": ")[1] for r in caplog.records if r.name.endswith("sync")
    ]
    assert events == ["started", "failed", "started", "finished"]


def test_remed_report_fails_without_home_facility(spark, tmp_path):
    no_facility_dir = write_tables(tmp_path, opdconfig=[])
    previews_df = dry_run_payloads(spark, no_facility_dir)
    assert_same_rows(previews_df, [("visit_type", 0, "[]"), ("remed", 15, None)])
    results_df = startup_sync_run(spark, no_facility_dir).drop("receiver")
    assert_same_rows(
        results_df, [("visit_type", 0, None, 0), ("remed", 15, None, 1)] * 3
    )


def test_sync_statements_rejects_blank_script_but_allows_no_result_set(spark, empty):
    with pytest.raises(ValueError, match="no statement"):
        sync_statements(spark, empty, [" "], UNREACHABLE_ENDPOINT)
    ddl_statements = ["CREATE TEMPORARY VIEW unused AS SELECT 1"]
    assert (
        sync_statements(spark, empty, ddl_statements, UNREACHABLE_ENDPOINT).records == 0
    )


def test_statements_run_in_order_and_preserve_caller_temp_views(spark, empty):
    statements = [
        "DECLARE VARIABLE today = DATE '2026-05-01'",
        "SELECT hospitalcode, today FROM OPDCONFIG;",
        "SET VARIABLE today = DATE '2000-01-01'",
        "DROP VIEW opdconfig",
    ]
    spark.range(5).createTempView("opdconfig")
    result_df = run_statements(open_tables(spark, empty), statements)
    assert spark.table("opdconfig").count() == 5 and spark.catalog.dropTempView(
        "opdconfig"
    )
    assert as_tuples(result_df) == [(HOME_FACILITY_CODE, date(2026, 5, 1))]


def test_only_last_query_is_evaluated_and_trailing_set_is_not_the_result(spark, empty):
    statements = [
        "SELECT raise_error('computed')",
        "-- goes into the report\nWITH home AS (SELECT hospitalcode FROM opdconfig) FROM home",
        "/* tidy up */ SET TIME ZONE 'UTC'",
    ]
    assert as_tuples(run_statements(open_tables(spark, empty), statements)) == [
        (HOME_FACILITY_CODE,)
    ]


def test_output_files_match_returned_json(spark, awkward, tmp_path):
    batches = encode_batch_payloads(spark, awkward, str(tmp_path / "bodies")).collect()
    assert read_sorted_lines(tmp_path / "bodies") == sorted(
        row.payload for row in batches if row.payload
    )
    exported = export_json_lines(spark, awkward, str(tmp_path / "lines")).collect()
    assert read_sorted_lines(tmp_path / "lines") == sorted(
        row.json_line for row in exported
    )


@pytest.fixture
def handed_in(spark, tmp_path):
    """Return report rows where batches 0-5 are valid and batch 6 has one invalid row out of two."""
    rows = [
        {"batch_id": n // 2, "hoscode": HOME_FACILITY_CODE, "visit_date": "2026-05-02"}
        for n in range(14)
    ]
    rows[-1]["visit_type_2"] = "many"
    return open_tables(spark, write_tables(tmp_path / "in", report_rows=rows))[
        "report_rows"
    ]


def received_request_ids(receiver: MockReceiver) -> list[int]:
    return sorted(request_id for request_id, _ in as_tuples(receiver.requests()))


def test_delivery_resumes_after_outage_without_resending(spark, handed_in, tmp_path):
    receiver = MockReceiver(spark)
    state_dir = str(tmp_path / "courier")
    with pytest.raises(DeliveryError, match="4 of 6"):
        BatchSender(spark, state_dir).deliver(
            handed_in, receiver.endpoint(down_after=1)
        )
    assert received_request_ids(receiver) == [0, 1]

    sender = BatchSender(spark, state_dir)
    assert sender.deliver(handed_in, receiver.endpoint()) == 4
    assert sender.deliver(handed_in, UNREACHABLE_ENDPOINT) == 0
    assert received_request_ids(receiver) == [0, 1, 2, 3, 4, 5]
    quarantined_df = sender.quarantine.read().select(
        "row_id", "visit_type_2", "first_bad_row_id"
    )
    assert_same_rows(quarantined_df, [(13, None, 14), (14, "many", 14)])


def test_restart_after_crash_resends_only_uncommitted_requests(
    spark, handed_in, tmp_path
):
    receiver = MockReceiver(spark)
    sender = BatchSender(spark, str(tmp_path / "courier"))
    with pytest.raises(PowerCut), power_cut(after_commits=2):
        sender.deliver(
            handed_in, receiver.endpoint(), connections=2, requests_per_wave=2
        )
    sender.deliver(handed_in, receiver.endpoint(), connections=2)
    assert received_request_ids(receiver) == [0, 1, 2, 2, 3, 3, 4, 5]


def test_error_body_with_status_200_does_not_acknowledge_batch(
    spark, handed_in, tmp_path
):
    sender = BatchSender(spark, str(tmp_path / "courier"))
    error_body = '{"status": "error"}'
    independent_batches_df = handed_in.withColumn(
        "hoscode", handed_in["batch_id"].cast("string")
    )
    with pytest.raises(DeliveryError, match="6 of 6"):
        sender.deliver(
            independent_batches_df,
            StubEndpoint(Response(200, error_body)),
            connections=1,
        )
    receipts_df = sender.receipts.read().select(
        "request_id", "status_code", "response_body"
    )
    assert_same_rows(
        receipts_df, [(batch_id, 200, error_body) for batch_id in range(6)]
    )


@pytest.mark.parametrize("per_wave", [3, 100])
def test_preserves_batch_order_per_facility_after_failed_request(
    spark, tmp_path, per_wave
):
    # Batch 2 spans facilities A and B, so they are ordered together; C is independent.
    facilities = ["A", "A", "AB", "C", "B", "C", "A", "B"]
    rows = [
        {"batch_id": batch_id, "hoscode": code, "visit_date": "2026-05-02"}
        for batch_id, codes in enumerate(facilities)
        for code in codes
    ]
    input_df = open_tables(spark, write_tables(tmp_path / "in", report_rows=rows))[
        "report_rows"
    ]
    sender = BatchSender(spark, str(tmp_path / "courier"))
    receiver = RecordingReceiver(tmp_path)
    with pytest.raises(DeliveryError, match="5 of 8"):
        failing_endpoint = RecordingReceiver(tmp_path, {1: Response(503, "")}).endpoint
        sender.deliver(input_df, failing_endpoint, requests_per_wave=per_wave)
    assert sender.deliver(input_df, receiver.endpoint) == 5
    assert [batch_id for batch_id in receiver.ids() if facilities[batch_id] != "C"] == [
        0,
        1,
        1,
        2,
        4,
        6,
        7,
    ]


def test_task_retry_resends_without_data_loss_or_double_counting(
    spark, handed_in, tmp_path
):
    class CrashingEndpoint(FolderEndpoint):
        def post(self, request_id, body, timeout):
            if request_id == 2 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().post(request_id, body, timeout)

    receiver = MockReceiver(spark)
    sender = BatchSender(spark, str(tmp_path / "courier"))
    assert (
        sender.deliver(handed_in, CrashingEndpoint(receiver.folder), connections=1) == 6
    )
    assert received_request_ids(receiver) == [0, 0, 1, 1, 2, 3, 4, 5]
    assert (
        sender.receipts.read().count() == 6
        and receiver.records(VISIT_TYPE).count() == 12
    )
