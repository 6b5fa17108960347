"""Test analysis rules at their boundaries, using synthetic rows and hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from tests.building import HOME_FACILITY_CODE, TODAY, write_tables
from tests.comparing import as_tuples, assert_same_rows
from tests.test_report_rules import Visit, make_clinical_rows, twice
from visitflow.delivery.receipts import delivery_outcomes, missed_sync_slots
from visitflow.periods import Lookback, Period
from visitflow.plans import dashboards, prescriptions, quality, regimens, sensitivity
from visitflow.plans.baskets import lookback_candidates
from visitflow.plans.drift import remed_late_row_drift
from visitflow.plans.patients import chronic_patient_register
from visitflow.plans.visit_types import visit_code_usage
from visitflow.receiver.monitoring import received_count_anomalies, request_verdicts

ONE_DAY = Period(TODAY, TODAY)
APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)
VISIT_TYPES = [{"ovstist": f"0{code}", "export_code": code} for code in "1235"]


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture
def histories(tmp_path):
    return lambda **visits: write_tables(tmp_path, **make_clinical_rows(visits))


def test_duplicate_lines_cause_missed_and_false_repeats(spark, tmp_path):
    tables = make_clinical_rows(
        {"hid": twice(0), "made": [Visit(0, "A:15"), Visit(30)], "same": twice(0)}
    )
    lines = [
        line | {"line_id": line_id} for line_id, line in enumerate(tables["opitemrece"])
    ]
    tables["opitemrece"] = lines + [
        line for line in lines if line["vn"] in ("hid 1", "made 0")
    ]
    result_df = sensitivity.remed_copy_impact(
        spark, write_tables(tmp_path, **tables), ONE_DAY
    )
    assert as_tuples(result_df) == [(TODAY, 2, 2, 1, 1)]


def test_refills_due_covers_two_weeks_from_tomorrow(spark, histories):
    source = histories(
        today=twice(30),
        tomorrow=twice(29),
        last_day=twice(16),
        too_far=twice(15),
        changed=[Visit(20, "A:60"), Visit(50)],
        came_since=[*twice(20), Visit(5, "B:1", ("J00",))],
    )
    assert_same_rows(
        regimens.refills_due(spark, source).select("hn", "due_date", "drugs"),
        [
            ("tomorrow", days_ago(-1), "A:30.0000"),
            ("last_day", days_ago(-14), "A:30.0000"),
        ],
    )


def test_funnel_assigns_basket_to_first_failed_criterion(spark, histories):
    source = histories(
        a=[Visit(0, codes=(), procedure=True)],
        b=[Visit(0, codes=("J00",), procedure=True)],
        c=[Visit(0, procedure=True)],
        d=[Visit(0), Visit(0), Visit(19)],
        e=[Visit(0, "A:60", ("I11",)), Visit(30)],
        f=[Visit(0, "A:60"), Visit(30)],
        g=[Visit(0), Visit(1, number=0), Visit(31)],
    )
    funnel_df = sensitivity.remed_criteria_funnel(
        spark, source, Period(days_ago(1), TODAY)
    )
    single_basket_outcomes = [
        "no_diagnosis",
        "not_in_cohort",
        "procedure",
        "diagnoses_differ",
        "drugs_differ",
    ]
    expected = [
        (TODAY, outcome, 1, 1) for outcome in [*single_basket_outcomes, "repeat"]
    ]
    expected += [
        (TODAY, "no_earlier_basket", 2, 1),
        (days_ago(1), "other_date_kept", 1, 1),
    ]
    assert_same_rows(funnel_df.filter("baskets > 0"), expected)


def test_wider_lookback_can_reduce_repeat_count(spark, histories):
    source = histories(
        near=[Visit(0), Visit(14, "B:5"), Visit(60)], far=[Visit(0), Visit(61)]
    )
    lookbacks = [Lookback(14, 60), Lookback(15, 60), Lookback(15, 61)]
    assert_same_rows(
        sensitivity.remed_gap_sweep(spark, source, lookbacks, ONE_DAY),
        [(14, 60, TODAY, 1, 0), (15, 60, TODAY, 1, 1), (15, 61, TODAY, 2, 2)],
    )


def test_each_code_normalization_level_matches_more_repeats(spark, histories):
    source = histories(
        exact=twice(0),
        padded=[Visit(0), Visit(30, codes=("i10 ",))],
        dotted=[Visit(0, codes=("E11.9", "-")), Visit(30, codes=("E119",))],
        other=twice(0, codes=("j00",)),
    )
    assert as_tuples(sensitivity.remed_code_cleanup(spark, source, ONE_DAY)) == [
        (TODAY, 1, 2, 3)
    ]


def test_rows_loaded_after_afternoon_run_change_repeat_count(spark, tmp_path):
    procedure_visits = [Visit(0, procedure=True), Visit(30)]
    tables = make_clinical_rows(
        {"just": twice(0), "code": twice(0), "line": twice(0), "lost": procedure_visits}
    )
    run_time = datetime(2026, 5, 2, 16)
    delays = [
        ("ovstdiag", "just 0", 0),
        ("ovstdiag", "code 0", 1),
        ("opitemrece", "line 1", 1),
        ("doctor_operation", "lost 0", 1),
    ]
    for table, vn, seconds in delays:
        overrides = {"loaded_at": run_time + timedelta(seconds=seconds)}
        tables[table] = [
            row | overrides if row["vn"] == vn else row for row in tables[table]
        ]
    result_df = remed_late_row_drift(spark, write_tables(tmp_path, **tables), ONE_DAY)
    assert as_tuples(result_df) == [(TODAY, 2, 3, 2, 1)]


def test_basket_changes_are_counted_per_drug(spark, histories):
    source = histories(
        more=[Visit(0, "A:60 B:5"), Visit(30)],
        less=[Visit(2, "A:0"), Visit(32, "A:30 B:5")],
        same=twice(1),
    )
    assert_same_rows(
        regimens.basket_changes(spark, source),
        [
            (MAY, "A", 0, 0, 1, 0, 1),
            (MAY, "B", 1, 0, 0, 0, 0),
            (APRIL, "A", 0, 0, 0, 1, 0),
            (APRIL, "B", 0, 1, 0, 0, 0),
        ],
    )


def test_frequent_drug_sets_min_support_is_inclusive(spark, histories):
    baskets = [
        Visit(0, "A:1 B:1"),
        Visit(1, "A:1 A:2"),
        Visit(2, "A:"),
        Visit(3, "B:1"),
    ]
    source = histories(cohort=baskets, other=[Visit(0, "A:1 B:1", ("J00",))])
    result_df = prescriptions.frequent_drug_sets(
        spark, source, Fraction(1, 2), min_baskets=1
    )
    assert_same_rows(result_df, [("A", 1, 3, 0.75), ("B", 1, 2, 0.5)])


def test_refill_gaps_use_distinct_dates(spark, histories):
    source = histories(
        p=[Visit(days) for days in (0, 0, 19, 39, 139, 240)], q=[Visit(5, "B:1")]
    )
    result_df = prescriptions.approx_refill_gap_quantiles(spark, source)
    assert as_tuples(result_df) == [("A", 4, 2, 19, 20, 101)]


def test_lookback_candidates_are_20_to_100_days_earlier(spark, histories):
    source = histories(p=[Visit(days) for days in (0, 0, 1, 19, 20, 20, 100, 101)])
    stats_by_visit = {
        row[1]: row[3:] for row in as_tuples(lookback_candidates(spark, source))
    }
    assert (stats_by_visit["p 0"], stats_by_visit["p 7"]) == (
        (3, 2, days_ago(100), days_ago(20)),
        (0, 0, None, None),
    )


def test_chronic_patient_lapses_after_100_days(spark, histories):
    source = histories(
        stays=[
            Visit(100, codes=("J00",)),
            Visit(200),
            Visit(200),
            Visit(300, codes=("E11",)),
        ],
        lapsed=[Visit(101), Visit(-1)],
        acute=[Visit(0, codes=("J00",))],
    )
    assert_same_rows(
        chronic_patient_register(spark, source),
        [
            ("stays", True, True, days_ago(300), 2, days_ago(100), False),
            ("lapsed", True, False, days_ago(101), 1, days_ago(101), True),
        ],
    )


def test_late_arrival_is_classified_too_late_from_day_15(spark, tmp_path):
    visit_time = datetime(2026, 4, 1, 23, 59)
    visits = [
        {"vn": "V", "vstdate": visit_time, "loaded_at": visit_time + timedelta(days)}
        for days in (-1, 0, 1, 14, 15)
    ]
    diagnoses = [{"vn": "V", "loaded_at": datetime(2026, 4, 2)}, {"vn": "unknown"}]
    source = write_tables(tmp_path, ovst=visits, ovstdiag=diagnoses)
    assert_same_rows(
        quality.late_arrival_profile(spark, source).drop("hoscode"),
        [
            ("ovst", "future", 1, -1.0, -1),
            ("ovst", "same_day", 1, 0.0, 0),
            ("ovst", "restated", 2, 7.5, 14),
            ("ovst", "too_late", 1, 15.0, 15),
            ("ovstdiag", "restated", 1, 1.0, 1),
            ("ovstdiag", "undated", 1, None, None),
        ],
    )


def test_quality_audit_counts_failed_lines_per_check(spark, tmp_path):
    valid_line = {
        "hn": "P",
        "vn": "V",
        "vstdate": date(2025, 1, 1),
        "qty": 1,
        "hcode": "",
    }
    defects = [
        {"line_id": 99},
        {"line_id": 99},
        {"qty": 0},
        {"qty": None, "hn": ""},
        {"vn": None},
    ]
    defects += [{"vn": "W", "hcode": "9"}, {"vn": "W", "vstdate": date(2025, 1, 2)}]
    source = write_tables(
        tmp_path,
        ovst=[{"vn": "V"}],
        opitemrece=[valid_line | defect for defect in defects],
    )
    audit_df = quality.source_quality_audit(spark, source).filter(
        "table_name = 'opitemrece'"
    )
    assert {
        check: (total_rows, failed_rows)
        for _, check, total_rows, failed_rows in as_tuples(audit_df)
    } == {
        **dict.fromkeys(["repeated_row", "missing_hn", "missing_vn"], (7, 1)),
        **dict.fromkeys(["unregistered_hcode", "bad_date"], (7, 1)),
        **dict.fromkeys(["bad_qty", "orphan_vn", "vn_on_several_dates"], (7, 2)),
    }


def write_api_requests(output_dir, *hour_body_pairs) -> str:
    requests = [
        {
            "report_name": "visit_type",
            "received_at": datetime(2026, 5, 1, hour),
            "request_body": body if isinstance(body, str) else json.dumps(body),
        }
        for hour, body in hour_body_pairs
    ]
    return write_tables(
        output_dir, api_requests=requests, hospital=[{"hospcode": HOME_FACILITY_CODE}]
    )


def test_requests_are_processed_in_arrival_order(spark, tmp_path):
    record = {"hoscode": HOME_FACILITY_CODE, "visit_date": "2026-04-01"}
    mixed_batch = [record, record, record | {"hoscode": "99999"}]
    source = write_api_requests(
        tmp_path,
        (9, record),
        (8, mixed_batch),
        (7, [record, {"hoscode": HOME_FACILITY_CODE}]),
        (6, "[{"),
    )
    assert_same_rows(
        request_verdicts(spark, source),
        [
            (1, 200, None, 1, 0, 0, 1),
            (2, 200, None, 2, 1, 1, 1),
            (3, 400, "missing_key", 0, 0, 0, 0),
            (4, 400, "invalid_body", 0, 0, 0, 0),
        ],
    )


def test_flags_counts_more_than_five_mads_from_peer_median(spark, tmp_path):
    # April 4 and 5 fall on a weekend, and that peer group is too small to establish a baseline.
    totals = {1: 20, 2: 20, 3: 18, 6: 22, 7: 18, 8: 30, 9: 31, 4: 0, 5: 900}
    body = [
        {
            "hoscode": HOME_FACILITY_CODE,
            "visit_date": f"2026-04-0{day}",
            "visit_type_2": total,
        }
        for day, total in totals.items()
    ]
    anomalies_df = received_count_anomalies(
        spark, write_api_requests(tmp_path, (8, body))
    )
    assert as_tuples(anomalies_df) == [
        (HOME_FACILITY_CODE, "2026-04-09", 31, 20.0, 2.0, 5.5)
    ]


def test_delivery_outcomes_depend_on_report_policy(spark, tmp_path):
    responses = [
        (200, ""),
        (299, "<html>"),
        (300, "{}"),
        (200, '{"status": "error"}'),
        (None, None),
    ]
    attempt = {"hoscode": HOME_FACILITY_CODE, "sent_at": datetime(2026, 5, 2, 23, 59)}
    receipts = [
        attempt | {"report_name": name, "status_code": status, "response_body": body}
        for name in ("visit_type", "remed")
        for status, body in responses
    ]
    source = write_tables(
        tmp_path, post_receipts=[*receipts, receipts[0] | {"receipt_id": 1}]
    )
    assert_same_rows(
        delivery_outcomes(spark, source),
        [
            (HOME_FACILITY_CODE, "visit_type", TODAY, 5, 3, 1, 1),
            (HOME_FACILITY_CODE, "remed", TODAY, 5, 1, 2, 2),
        ],
    )


def test_sync_slot_only_counts_attempts_within_its_hour(spark, tmp_path):
    attempts = {
        "01 07:30": 200,
        "01 15:59": 200,
        "01 17:00": 200,
        "02 08:29": 500,
        "02 16:59": 200,
    }
    sender = {"sender_id": 1, "report_name": "remed"}
    receipts = [
        sender
        | {
            "sent_at": datetime.fromisoformat(f"2026-05-{sent_at}"),
            "status_code": status,
        }
        for sent_at, status in attempts.items()
    ]
    source = write_tables(tmp_path, post_receipts=receipts)
    result_df = missed_sync_slots(spark, source, Period(MAY, TODAY))
    assert_same_rows(
        result_df, [(1, "remed", 2, 1, 1, 2), (1, "visit_type", 0, 0, 4, 4)]
    )


def test_visit_code_usage_classifies_each_local_code(spark, tmp_path):
    codes = ["01", "02", "02", "05", "77", None]
    visits = [
        {"ovstist": code, "vstdate": datetime(2026, 4, day)}
        for day, code in enumerate(codes, 1)
    ]
    source = write_tables(
        tmp_path, ovst=visits, ovstist=[*VISIT_TYPES, VISIT_TYPES[-1]]
    )
    usage_df = visit_code_usage(spark, source).selectExpr(
        "ovstist",
        "visits",
        "day(first_date)",
        "day(last_date)",
        "lookup_rows",
        "finding",
    )
    assert_same_rows(
        usage_df,
        [
            ("01", 1, 1, 1, 1, "not_counted"),
            ("02", 2, 2, 3, 1, "counted"),
            ("05", 1, 4, 4, 2, "ambiguous"),
            ("77", 1, 5, 5, 0, "unmapped"),
            (None, 1, 6, 6, 0, "unmapped"),
        ],
    )


@pytest.fixture
def network(tmp_path):
    visit_types_by_facility = {
        "A": "52",
        "B": "5533",
        "C": "2",
        "D": "1",
        "unregistered": "5",
    }
    visits = [
        {
            "hcode": code,
            "ovstist": f"0{visit_type}",
            "vstdate": datetime(2026, 4, 30, 23, 59),
        }
        for code, visit_types in visit_types_by_facility.items()
        for visit_type in visit_types
    ]
    registry = [
        {"hospcode": code, "hosptype": "clinic", "province": "P", "district": district}
        for code, district in zip("ABCD", "1122")
    ]
    return write_tables(tmp_path, ovst=visits, ovstist=VISIT_TYPES, hospital=registry)


def test_area_rollup_sums_counts_and_groups_unregistered_facilities_separately(
    spark, network
):
    rollup_df = dashboards.visit_type_area_rollup(spark, network).filter(
        "area_level <> 'facility'"
    )
    assert_same_rows(
        rollup_df.drop("hoscode"),
        [
            (APRIL, "district", "P", "1", 2, 1, 2, 3),
            (APRIL, "district", "P", "2", 2, 1, 0, 0),
            (APRIL, "district", None, None, 1, 0, 0, 1),
            (APRIL, "province", "P", None, 4, 2, 2, 3),
            (APRIL, "province", None, None, 1, 0, 0, 1),
            (APRIL, "total", None, None, 5, 2, 2, 4),
        ],
    )


def test_equal_telemedicine_shares_have_same_rank(spark, network):
    assert_same_rows(
        dashboards.telemedicine_ranking(spark, network).drop("hosptype"),
        [
            ("A", 1, 2, 0.5, 1, 0.428571428571),
            ("B", 2, 4, 0.5, 1, 0.428571428571),
            ("C", 0, 1, 0.0, 3, 0.428571428571),
            ("D", 0, 0, None, None, 0.428571428571),
        ],
    )
