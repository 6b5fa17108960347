"""Refresh and backfill jobs for the stored report tables.

Each run recomputes its whole period and upserts the result by key, which picks up late and
corrected source rows. Keys absent from a run's output are left unchanged, and runs are safe to
interrupt or repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.delivery.batches import filter_valid_batches
from visitflow.delivery.records import normalize_report_rows
from visitflow.delivery.sync import compute_report
from visitflow.operators.keyed import get_latest_per_key
from visitflow.periods import (
    ANALYSIS_DAY,
    HISTORY_START,
    REPORTING_START,
    Period,
    timestamp_literal,
)
from visitflow.plans.pairing import DEFAULT_RULES, RepeatRules
from visitflow.plans.repeats import build_repeat_series
from visitflow.reports import REMED, REPORT_KEY, VISIT_TYPE, Report
from visitflow.sinks.stored_table import StoredTable, partition_by_month, report_table
from visitflow.sources.tables import Source, open_tables
from visitflow.warehouse.visits import get_edited_visits
from visitflow.workspace import new_temp_path, scratch_scope

RECENT_RUNS = tuple(Period.trailing(ANALYSIS_DAY, days=2).run_moments())


def refresh_report(
    spark: SparkSession,
    source: Source,
    report: Report,
    run_at: datetime,
    target: str,
    as_loaded: bool = False,
    with_edits: bool = False,
) -> None:
    """Recompute the table at ``target`` for a run at ``run_at``. Needs only the report columns.

    ``as_loaded`` replays a past run by excluding rows whose ``loaded_at`` is after ``run_at``.
    ``with_edits`` applies ``ovst_edits`` to the visits. A report with an invalid record fails
    before anything is written.
    """
    tables = open_tables(spark, source)
    if as_loaded:
        tables = tables.loaded_by(run_at)
    if with_edits and report.name == VISIT_TYPE.name:
        period = Period(REPORTING_START, run_at.date())
        tables = tables.replacing(ovst=get_edited_visits(tables, period))
    with scratch_scope(spark):
        records = compute_report(tables, report, run_at.date()).valid_records()
        timestamped_records = records.withColumn(
            "refreshed_at", timestamp_literal(run_at)
        )
        report_table(spark, target).upsert(timestamped_records)


def visit_type_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    runs: Sequence[datetime] = RECENT_RUNS,
) -> DataFrame:
    """Recompute the stored visit-type table from the visits and edits loaded by each run time."""
    return _backfill_report(spark, source, VISIT_TYPE, target, runs)


def remed_summary_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    runs: Sequence[datetime] = RECENT_RUNS,
) -> DataFrame:
    """Recompute the repeat table's trailing 15 days as of each run time, and return the table."""
    return _backfill_report(spark, source, REMED, target, runs)


def _backfill_report(
    spark: SparkSession,
    source: Source,
    report: Report,
    target: str | None,
    runs: Sequence[datetime],
) -> DataFrame:
    tables = open_tables(spark, source)
    target = target or new_temp_path(spark, report.name)
    for run_at in sorted(runs):
        refresh_report(
            spark, tables, report, run_at, target, as_loaded=True, with_edits=True
        )
    return report_table(spark, target).read()


def remed_history_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = HISTORY_START,
    last: date = ANALYSIS_DAY,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill and return the daily repeat series and its denominators for a date range.

    Rows at ``target`` outside the range are left unchanged.
    """
    period = Period(first, last)
    if period.length == 0:
        raise ValueError(f"there is no day from {first} through {last}")
    path = target or new_temp_path(spark, "remed_history")
    table = StoredTable(spark, path, ["visit_date"], partition_by_month("visit_date"))
    with scratch_scope(spark):
        table.upsert(build_repeat_series(open_tables(spark, source), period, rules))
    return table.read().filter(period.contains("visit_date"))


def replace_by_key(
    spark: SparkSession, source: Source, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert valid batches into the summary table at ``target``, keeping the latest row per key.

    Batches are split into ``loads`` consecutive ID ranges, each written atomically. The result
    does not depend on how they are split.
    """
    if loads < 1:
        raise ValueError("the batches need at least one load")
    records = normalize_report_rows(spark, source)
    table = report_table(spark, target or new_temp_path(spark, "batch_summary"))
    min_id, max_id = records.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
    boundaries = {
        min_id + (max_id + 1 - min_id) * step // loads for step in range(loads + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        valid_df = filter_valid_batches(
            records.filter(F.col("batch_id").between(start, end - 1))
        )
        latest_df = get_latest_per_key(valid_df, REPORT_KEY, ["batch_id", "row_id"])
        table.upsert(latest_df.select(*VISIT_TYPE.columns, "batch_id"))
    return table.read()
