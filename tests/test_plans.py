"""Physical plan checks that ensure the jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import as_tuples, assert_same_rows
from visitflow.delivery.export import export_json_lines
from visitflow.delivery.receipts import decode_receipts, delivery_outcomes
from visitflow.operators.joins import lookup_join
from visitflow.periods import REPORTED_PERIOD, RESTATED_PERIOD, Period
from visitflow.plans.baskets import drug_lines, prior_visits
from visitflow.plans.pairing import RepeatSearch
from visitflow.plans.regimens import top_repeated_regimens
from visitflow.plans.repeats import remed_by_facility, remed_summary, repeat_visits
from visitflow.plans.visit_types import visit_type_daily
from visitflow.receiver.monitoring import missing_report_days
from visitflow.receiver.validation import get_received_counts
from visitflow.session import changed_settings
from visitflow.sources.tables import open_tables
from visitflow.warehouse.visits import get_edited_visits

# Make the optimizer plan kilobytes of test data as it would gigabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scans(spark, df: DataFrame, table_name: str) -> list[str]:
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = [
            line
            for line in get_physical_plan(df).splitlines()
            if f"/{table_name}.parquet" in line
        ]
    assert scans
    return scans


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_visit_scan_prunes_columns_and_pushes_down_date_filter(spark, sample):
    (scan,) = get_table_scans(spark, visit_type_daily(spark, sample), "ovst")
    assert get_scanned_columns(scan) == {"hcode", "vstdate", "ovstist"}
    assert (
        "GreaterThanOrEqual(vstdate,2026-03-23" in scan
        and "LessThan(vstdate,2026-05-03" in scan
    )


def test_pairing_scans_only_key_columns_within_lookback_window(spark, sample):
    search = RepeatSearch(open_tables(spark, sample), RESTATED_PERIOD)
    for scan in get_table_scans(
        spark, search.with_prior(search.tested()), "opitemrece"
    ):
        assert get_scanned_columns(scan) == {"hn", "vn", "vstdate", "icode"}
        assert re.search(r"GreaterThanOrEqual\(vstdate,2026-(01-08|04-18)", scan)


def test_drug_lines_scan_prunes_date_partitions(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    lines_df = tables["opitemrece"].filter("vstdate > '2026-04-10'")
    lines_df.write.partitionBy("vstdate").parquet(f"{tmp_path}/opitemrece.parquet")
    partitioned_tables = tables.replacing(
        opitemrece=open_tables(spark, tmp_path)["opitemrece"]
    )
    recent_df = drug_lines(partitioned_tables, RESTATED_PERIOD)
    (scan,) = get_table_scans(spark, recent_df, "opitemrece")
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2026-04-18", scan)
    assert recent_df.count() == drug_lines(tables, RESTATED_PERIOD).count()


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Run a query with auto-broadcast disabled and return the plans of its result and writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(query, source) -> str:
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with changed_settings(spark, conf):
            return "\n".join([get_physical_plan(query(spark, source)), *plans])

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return run_query


@pytest.mark.parametrize(
    "query",
    [
        visit_type_daily,
        remed_summary,
        remed_by_facility,
        repeat_visits,
        prior_visits,
        missing_report_days,
    ],
)
def test_plans_have_no_cross_joins_forced_broadcasts_or_python_udfs(
    all_plans, awkward, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython", all_plans(query, awkward)
    )


def test_remed_summary_scans_diagnoses_once_and_limits_shuffles(
    spark, all_plans, awkward
):
    tables = open_tables(spark, awkward)
    plans = all_plans(
        remed_summary, tables.replacing(drugitems=F.broadcast(tables["drugitems"]))
    )
    assert (
        plans.count("/ovstdiag.parquet")
        == plans.count("/doctor_operation.parquet")
        == 1
    )
    assert len(re.findall(r"\bExchange ", plans)) <= 15


def test_refresh_scans_only_visit_ids_outside_period(spark, awkward):
    edited_df = get_edited_visits(open_tables(spark, awkward), REPORTED_PERIOD)
    period_scan, id_scan = get_table_scans(spark, edited_df, "ovst")
    assert "GreaterThanOrEqual(vstdate,2026-03-23" in period_scan
    assert (
        get_scanned_columns(id_scan) == {"visit_id"}
        and "GreaterThanOrEqual(visit_id" in id_scan
    )


def test_each_request_body_is_parsed_once(spark, awkward):
    assert (
        get_physical_plan(get_received_counts(open_tables(spark, awkward))).count(
            "parseJson"
        )
        == 1
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(top_repeated_regimens(spark, awkward)),
    )


def test_lookup_join_to_aggregate_splits_skewed_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with changed_settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_prior_visits_uses_skew_join_for_hot_patient_key(spark):
    lines_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'walk-in', string(id)) AS hn",
        "sha1(string(id)) AS vn",
        "if(id = 0, DATE '2026-01-01', DATE '2026-02-01') AS vstdate",
        "'A' AS icode",
    )
    with changed_settings(spark, LARGE_TABLE_CONF):
        paired_df = prior_visits(
            spark, {"opitemrece": lines_df, "drugitems": lines_df.limit(1)}
        )
        assert sum(row.gap_days == 31 for row in paired_df.collect()) == 29_999
        assert re.search(
            r"Join\(skew=true\).*hn.*LeftOuter", get_physical_plan(paired_df)
        )


def test_repeat_search_uses_skew_join_for_hot_patient_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'walk-in', string(id)) AS hn",
        "sha1(string(id)) AS vn",
        "if(id = 0, DATE '2026-01-01', DATE '2026-02-01') AS vstdate",
        "'A' AS icode",
        "1 AS qty",
        "'I10' AS icd10",
    )
    source_dfs = dict.fromkeys(["opitemrece", "ovstdiag"], df)
    source_dfs |= dict.fromkeys(
        ["drugitems", "doctor_operation"], df.filter("hn = '1'")
    )
    with changed_settings(spark, LARGE_TABLE_CONF):
        repeats_df = RepeatSearch(open_tables(spark, source_dfs), Period()).repeats()
        assert len(repeats_df.collect()) == 19_999
        assert re.search(
            r"Join\(skew=true\).*hn.*vstdate", get_physical_plan(repeats_df)
        )


def make_chronic_visit_tables(spark, visits_df: DataFrame):
    """Build source tables where every visit has the same drug and diagnosis, and no procedure."""
    df = visits_df.selectExpr("*", "'A' AS icode", "1 AS qty", "'I10' AS icd10")
    source_dfs = {
        "drugitems": F.broadcast(df.limit(1)),
        "doctor_operation": df.limit(0),
    }
    return open_tables(
        spark, source_dfs | dict.fromkeys(["opitemrece", "ovstdiag"], df)
    )


@pytest.fixture
def copies(monkeypatch):
    """Capture the row count and final physical plan of every Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        writes.append((writer._df.toArrow().num_rows, get_physical_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return writes


def test_short_period_materializes_only_compared_baskets(spark, copies):
    # 100 patients have visits in February and March; only one also has a visit in April.
    visits_df = spark.range(201).selectExpr(
        "string(id % 100) AS hn",
        "string(id) AS vn",
        "add_months(DATE '2026-02-20', int(id div 100)) AS vstdate",
    )
    repeats_df = RepeatSearch(
        make_chronic_visit_tables(spark, visits_df), RESTATED_PERIOD
    ).repeats()
    assert as_tuples(repeats_df.select("hn", "vn", "prior_vn")) == [("0", "200", "100")]
    assert {row_count for row_count, _ in copies} == {2}


def test_short_period_uses_skew_join_when_session_does_not_force_it(spark, copies):
    visits_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'walk-in', string(id)) AS hn",
        "sha1(string(id)) AS vn",
        "if(id = 0, DATE '2026-03-20', DATE '2026-04-20') AS vstdate",
    )
    default_skew_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with changed_settings(spark, LARGE_TABLE_CONF | default_skew_conf):
        repeats_df = RepeatSearch(
            make_chronic_visit_tables(spark, visits_df), RESTATED_PERIOD
        ).repeats()
        assert repeats_df.count() == 9_999
    assert any(re.search(r"Join\(skew=true\).*hn.*vstdate", plan) for _, plan in copies)


@pytest.mark.parametrize("per_facility", [False, True])
def test_short_and_long_periods_give_the_same_outcomes(spark, awkward, per_facility):
    tables = open_tables(spark, awkward)
    lines_to_date_df = tables["opitemrece"].filter(
        Period(last=RESTATED_PERIOD.last).contains("vstdate")
    )
    tables = tables.replacing(opitemrece=lines_to_date_df)
    short_outcomes, long_outcomes = (
        RepeatSearch(tables, period, per_facility=per_facility).outcomes().toArrow()
        for period in (RESTATED_PERIOD, Period(RESTATED_PERIOD.first, date(2030, 1, 1)))
    )
    assert long_outcomes.num_rows
    assert_same_rows(short_outcomes, as_tuples(long_outcomes))


def test_exported_lines_are_scanned_and_encoded_once(all_plans, awkward):
    assert all_plans(export_json_lines, awkward).count("/opitemrece.parquet") == 1


@pytest.mark.parametrize("query", [decode_receipts, delivery_outcomes])
def test_response_bodies_are_decoded_before_any_shuffle(all_plans, awkward, query):
    assert not re.search(
        "(Exchange|Aggregate).*response_body", all_plans(query, awkward)
    )
