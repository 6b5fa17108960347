"""Tests for the warehouse jobs, including idempotency and recovery from mid-run failures."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import HOME_FACILITY_CODE, PowerCut, power_cut, write_tables
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows
from visitflow.delivery.records import InvalidRecords
from visitflow.plans.repeats_sql import REMED_SUMMARY
from visitflow.plans.visit_types_sql import VISIT_TYPE_DAILY
from visitflow.reports import REMED
from visitflow.session import changed_settings
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import open_tables
from visitflow.warehouse import warehouse_sql
from visitflow.warehouse.lines import land_item_lines
from visitflow.warehouse.scheduled import (
    refresh_reports,
    run_log_table,
    read_stored_reports,
)
from visitflow.warehouse.summaries import (
    RECENT_RUNS,
    refresh_report,
    remed_history_backfill,
    replace_by_key,
    visit_type_refresh,
)
from visitflow.warehouse.visits import apply_visit_edits, visit_summary_table


def test_refresh_is_resumable_and_idempotent(spark, awkward, tmp_path):
    with pytest.raises(PowerCut), power_cut(after_commits=2):
        visit_type_refresh(spark, awkward, str(tmp_path))
    resumed = visit_type_refresh(spark, awkward, str(tmp_path), RECENT_RUNS[1:])
    assert_matches_sql(resumed, awkward, warehouse_sql.REFRESHED_VISIT_TYPES)


def test_refresh_keeps_existing_row_when_all_visits_for_day_are_deleted(
    spark, tmp_path
):
    morning, afternoon = RECENT_RUNS[:2]
    source = write_tables(
        tmp_path,
        ovst=[{"visit_id": 1, "vstdate": datetime(2026, 4, 1), "ovstist": "02"}],
        ovstist=[{"ovstist": "02", "export_code": "2"}],
        ovst_edits=[
            {
                "visit_id": 1,
                "edit_kind": "delete",
                "edited_at": morning,
                "loaded_at": afternoon,
            }
        ],
    )
    stored = visit_type_refresh(spark, source, runs=[morning, afternoon])
    assert as_tuples(stored) == [(HOME_FACILITY_CODE, "2026-04-01", 1, 0, 0, morning)]


def test_refresh_with_invalid_key_writes_nothing(spark, tmp_path):
    invalid_source = write_tables(tmp_path / "in", opdconfig=[{"hospitalcode": ""}])
    with pytest.raises(InvalidRecords):
        refresh_report(
            spark, invalid_source, REMED, RECENT_RUNS[0], str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_backfill_overwrites_only_its_date_range(spark, awkward, empty, tmp_path):
    target, cutoff = str(tmp_path), date(2026, 4, 25)
    before = as_tuples(
        remed_history_backfill(spark, awkward, target, first=date(2026, 4, 20))
    )
    zero_rows = as_tuples(remed_history_backfill(spark, empty, target, first=cutoff))
    unchanged_rows = [row for row in before if row[0] < cutoff]
    assert any(row[1] for row in unchanged_rows)
    assert_same_rows(StoredTable(spark, target).read(), unchanged_rows + zero_rows)
    with pytest.raises(ValueError, match="no day"):
        remed_history_backfill(
            spark, awkward, target, first=cutoff, last=date(2026, 4, 24)
        )


@pytest.mark.parametrize("loads", [1, 4])
def test_batch_upsert_is_independent_of_load_count(spark, awkward, loads):
    merged = replace_by_key(spark, awkward, loads=loads)
    assert_matches_sql(merged, awkward, warehouse_sql.MERGED_BATCHES)


def test_failed_batch_load_keeps_earlier_commits_and_retry_is_idempotent(
    spark, awkward, tmp_path
):
    with pytest.raises(PowerCut), power_cut(after_commits=1):
        replace_by_key(spark, awkward, str(tmp_path))
    (max_batch_id,) = (
        StoredTable(spark, str(tmp_path)).read().selectExpr("max(batch_id)").first()
    )
    pending = open_tables(spark, awkward)["report_rows"].filter(
        f"batch_id > {max_batch_id}"
    )
    for _ in range(2):
        merged = replace_by_key(spark, {"report_rows": pending}, str(tmp_path), loads=1)
        assert_matches_sql(merged, awkward, warehouse_sql.MERGED_BATCHES)


def test_late_arriving_lines_load_into_earlier_months_without_duplicates(
    spark, awkward, tmp_path
):
    tables = open_tables(spark, awkward)
    for snapshot in (tables.loaded_by(datetime(2026, 4, 1)), tables, tables):
        land_item_lines(spark, snapshot, str(tmp_path))
    is_valid = "hn IS NOT NULL AND vn IS NOT NULL AND vstdate IS NOT NULL"
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/drug_lines").read(),
        awkward,
        f"SELECT DISTINCT * FROM opitemrece SEMI JOIN drugitems USING (icode) WHERE {is_valid}",
    )
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        awkward,
        f"""SELECT DISTINCT *, if(hn IS NULL, 'no_patient', 'no_visit') AS outcome
            FROM opitemrece WHERE NOT ({is_valid})""",
    )


def test_edits_are_idempotent_and_unmatched_edits_are_quarantined(
    spark, awkward, tmp_path
):
    apply_visit_edits(spark, awkward, str(tmp_path))
    reapplied = apply_visit_edits(spark, awkward, str(tmp_path))
    assert_matches_sql(reapplied, awkward, warehouse_sql.CURRENT_VISITS)
    unmatched = StoredTable(spark, f"{tmp_path}/unknown_edits").read()
    assert not unmatched.isEmpty()
    assert_matches_sql(
        unmatched,
        awkward,
        "SELECT DISTINCT * FROM ovst_edits ANTI JOIN ovst USING (visit_id)",
    )


def test_visit_summary_is_partitioned_by_month_and_overwritten(
    spark, awkward, empty, tmp_path
):
    visit_summary_table(spark, awkward, str(tmp_path))
    partitions = {
        Path(folder).name for folder in StoredTable(spark, str(tmp_path)).folders()
    }
    assert {"month=2026-04", "month=2026-05", "month=undated"} <= partitions
    assert visit_summary_table(spark, empty, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("shares_per_core", [2, 4])
def test_visit_summary_shuffle_partitions_scale_with_input_size(
    spark, empty, monkeypatch, shares_per_core
):
    tasks = shares_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * tasks).selectExpr(
        "id AS visit_id",
        "id AS line_id",
        "string(id) AS vn",
        "'10001' AS hcode",
        "DATE '2026-04-01' AS vstdate",
        "'A' AS icode",
        "2 AS qty",
        "3 AS unitprice",
    )
    data = open_tables(spark, {"ovst": df, "opitemrece": df})
    tables = open_tables(spark, empty).replacing(
        ovst=data["ovst"], opitemrece=data["opitemrece"]
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        writer._df.collect()
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("visitflow.session.ROWS_PER_TASK", 100, raising=False)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        summary = visit_summary_table(spark, tables)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    (plan,) = plans
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)) == {
        str(tasks)
    }
    assert "coalesced" not in plan
    assert summary.agg(F.count("*"), F.sum("billed_amount")).first() == (
        100 * tasks,
        600 * tasks,
    )


def test_report_failure_is_logged_and_does_not_block_other_report(spark, tmp_path):
    visits = [{"hcode": "10001", "vstdate": datetime(2026, 4, 1)}]
    source = write_tables(tmp_path / "in", opdconfig=[], ovst=visits)
    for _ in range(2):
        failures = refresh_reports(
            spark, source, str(tmp_path), "UTC", lambda: RECENT_RUNS[0]
        )
    assert list(failures) == ["remed"]
    assert [row[0] for row in as_tuples(read_stored_reports(spark, str(tmp_path)))] == [
        "visit_type"
    ]
    runs = (
        run_log_table(spark, str(tmp_path))
        .read()
        .selectExpr("report_name", "left(error, 14)")
    )
    assert_same_rows(runs, [("visit_type", None), ("remed", "InvalidRecords")])


def test_edits_move_visits_into_and_out_of_the_period(spark, tmp_path):
    in_period = datetime(2026, 4, 1)
    out_of_period = datetime(2005, 4, 1)
    run_at = RECENT_RUNS[0]
    update = {"edit_kind": "update", "edited_at": in_period, "ovstist": "02"}
    source = write_tables(
        tmp_path,
        ovst=[{"visit_id": 1, "vstdate": out_of_period}] * 2
        + [{"visit_id": 2, "vstdate": in_period}],
        ovstist=[{"ovstist": "02", "export_code": "2"}],
        ovst_edits=[
            update | {"visit_id": visit_id, "vstdate": visit_date}
            for visit_id, visit_date in [
                (1, in_period),
                (2, out_of_period),
                (3, in_period),
            ]
        ],
    )
    stored = visit_type_refresh(spark, source, runs=[run_at])
    assert as_tuples(stored) == [(HOME_FACILITY_CODE, "2026-04-01", 2, 0, 0, run_at)]
