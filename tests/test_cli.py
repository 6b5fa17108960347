"""Test the CLI in-process, using the shared Spark test session."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest

from tests.building import HOME_FACILITY_CODE, write_tables
from tests.comparing import assert_matches_sql
from tests.test_databases import create_derby_database
from visitflow.cli import PASSWORD_ENV_VAR, main
from visitflow.plans.visit_types_sql import VISIT_TYPE_DAILY
from visitflow.reports import REPEAT_COUNT
from visitflow.sinks.endpoints import StubEndpoint, Response
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import open_tables
from visitflow.streaming.streaming_sql import DELIVERY_OUTAGES

pytestmark = pytest.mark.usefixtures("spark")


def test_dry_run_prints_both_reports(awkward, tmp_path, capsys):
    (tmp_path / "settings").write_text(f"--source\n{awkward}\n--today\n2026-05-02\n")
    assert main(["sync", f"@{tmp_path / 'settings'}", "--dry-run", "--compact"]) == 0
    visit_types, repeats = map(json.loads, capsys.readouterr().out.splitlines())
    assert "visit_type_5" in visit_types[0] and len(repeats) == 15


def test_sql_file_overrides_report_query(empty, tmp_path, capsys, caplog):
    sql_path = tmp_path / "own.sql"
    sql_path.write_text(
        "SELECT hospitalcode hoscode, 'x' visit_date FROM opdconfig;", "utf-8-sig"
    )
    command = [
        "sync",
        "--source",
        empty,
        "--report",
        "remed",
        "--sql-file",
        str(sql_path),
    ]
    assert main([*command, "--dry-run"]) == 0
    records = json.loads(capsys.readouterr().out)
    assert records == [
        {"hoscode": HOME_FACILITY_CODE, "visit_date": "x", REPEAT_COUNT: 0}
    ]
    assert main(command) == 1 and "no destination" in caplog.text


def test_queries_can_be_listed_and_run_on_an_extract(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert "visit_type_daily" in capsys.readouterr().out
    main(["extract", "--source", awkward, "--target", f"{tmp_path}/copy"])
    main(
        [
            "run",
            "visit_type_daily",
            "--source",
            f"{tmp_path}/copy",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), awkward, VISIT_TYPE_DAILY)


def test_period_option_sets_query_date_range(awkward, capsys):
    main(
        [
            "run",
            "telemedicine_trend",
            "--source",
            awkward,
            "--period",
            "2026-04-20..2026-04-21",
        ]
    )
    output_dates = re.findall(r"2026-\d\d-\d\d", capsys.readouterr().out)
    assert set(output_dates) == {"2026-04-20", "2026-04-21"}


def test_stored_tables_can_be_refreshed_backfilled_and_streamed(
    spark, awkward, tmp_path
):
    def run_and_read(command: str, table_suffix: str = ""):
        target = f"{tmp_path}/{command.split()[0]}"
        assert main([*command.split(), "--source", awkward, "--target", target]) == 0
        return StoredTable(spark, target + table_suffix).read()

    assert run_and_read("refresh --report remed --at 2026-05-02T16:00").count() == 15
    assert run_and_read("backfill --first 2026-04-01 --last 2026-04-30").count() == 30
    assert_matches_sql(
        run_and_read("stream outages", "/outages"), awkward, DELIVERY_OUTAGES
    )


def test_resend_and_batches_skip_posting_without_pending_data(empty, tmp_path):
    # The URL is a placeholder and is never contacted.
    common_args = ["--source", empty, "--url", "http://receiver.invalid/"]
    assert main(["resend", *common_args]) == 0
    assert main(["batches", *common_args, "--target", str(tmp_path)]) == 0


def test_invalid_usage_raises_descriptive_errors(empty, monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    # The database host and user are placeholders.
    with pytest.raises(ValueError, match="password"):
        main(
            [
                "sync",
                "--db-host",
                "db.invalid",
                "--db-user",
                "reader",
                "--db-name",
                "records",
            ]
        )
    with pytest.raises(SystemExit, match="no query named"):
        main(["run", "nothing", "--source", empty])
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["run", "typed_visits", "--source", empty, "--target", "anywhere"])


def run_cli_json(capsys, *args: str) -> list[dict]:
    assert main(["sync", "--dry-run", *args]) == 0
    return json.loads(capsys.readouterr().out)


def test_current_date_uses_configured_time_zone(empty, capsys):
    # These two time zones are always 24 hours apart.
    west_record, east_record = (
        run_cli_json(
            capsys, "--source", empty, "--report", "remed", "--time-zone", zone
        )[0]
        for zone in ("Pacific/Honolulu", "Pacific/Kiritimati")
    )
    assert date.fromisoformat(east_record["visit_date"]) > date.fromisoformat(
        west_record["visit_date"]
    )


def test_repeats_can_be_reported_per_facility(tmp_path, capsys):
    source = write_tables(
        tmp_path, hospital=[{"hospcode": "10001"}, {"hospcode": "10002"}]
    )
    records = run_cli_json(
        capsys, "--source", source, "--report", "remed", "--per-facility"
    )
    assert [record["hoscode"] for record in records] == ["10001"] * 15 + ["10002"] * 15


def test_rejected_repeat_report_fails_only_in_strict_mode(empty, monkeypatch):
    rejecting_endpoint = StubEndpoint(Response(400, ""))
    monkeypatch.setattr(
        "visitflow.delivery.sync.as_endpoint", lambda destination: rejecting_endpoint
    )
    command = ["sync", "--source", empty, "--report", "remed"]
    assert (main(command), main([*command, "--strict"])) == (0, 1)


def test_in_database_report_matches_spark_report(spark, awkward, monkeypatch, capsys):
    tables = open_tables(spark, awkward)
    database = create_derby_database(
        spark, {name: tables[name] for name in ("ovst", "ovstist", "opdconfig")}
    )
    monkeypatch.setattr("visitflow.cli.Database.server", lambda *_, **kwargs: database)
    report_args = ["--report", "visit_type", "--today", "2026-05-02"]
    database_records = run_cli_json(
        capsys, "--db-host", "db.invalid", "--in-database", *report_args
    )
    assert database_records == run_cli_json(capsys, "--source", awkward, *report_args)


def test_folders_command_lists_current_and_superseded_data_paths(
    spark, empty, tmp_path, capsys
):
    def list_data_paths(*flags: str) -> list[str]:
        main(["folders", f"{tmp_path}/remed", *flags])
        return capsys.readouterr().out.splitlines()

    assert main(["refresh", "--source", empty, "--target", str(tmp_path)]) == 0
    initial_paths = list_data_paths()
    assert main(["refresh", "--source", empty, "--target", str(tmp_path)]) == 0
    assert (
        spark.read.parquet(*list_data_paths()).count() == 15
        and list_data_paths("--superseded") == initial_paths
    )
