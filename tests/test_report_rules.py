"""Hand-computed cases for the two reports, each covering one rule. All patients are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import NamedTuple

import pytest

from tests.building import HOME_FACILITY_CODE, TODAY, write_tables
from tests.comparing import as_tuples, assert_same_rows
from visitflow.periods import RESTATED_PERIOD, Lookback
from visitflow.plans.pairing import RepeatRules
from visitflow.plans.regimens import repeat_chains
from visitflow.plans.repeats import remed_by_facility, remed_summary, repeat_visits
from visitflow.plans.visit_types import visit_type_daily


@pytest.fixture(scope="module")
def typed_visits(tmp_path_factory):
    visits = [
        (None, "2026-03-22 23:59:59", "02"),
        (None, "2026-03-23", "02"),
        ("", "2026-03-23", "03"),
        (HOME_FACILITY_CODE, "2026-03-23", "05"),
        (HOME_FACILITY_CODE, "2026-03-23", "06"),
        ("10001", "2026-04-01", "01"),
        ("10001", "2026-04-01", "99"),
        ("10001", "2026-04-01", "07"),
        ("10001", "2026-04-02", None),
        ("10001", "2026-05-02 23:59:59", "02"),
        ("10001", "2026-05-03", "02"),
        ("10001", None, "02"),
    ]
    export_codes = {
        "01": "1",
        "02": "2",
        "03": "3",
        "05": "5",
        "06": "5",
        "07": None,
        None: "2",
    }
    return write_tables(
        tmp_path_factory.mktemp("typed"),
        ovst=[
            {
                "hcode": hcode,
                "vstdate": visited_at and datetime.fromisoformat(visited_at),
                "ovstist": code,
            }
            for hcode, visited_at, code in visits
        ],
        ovstist=[
            {"ovstist": code, "export_code": export_code}
            for code, export_code in export_codes.items()
        ],
    )


def test_visit_types_are_counted_per_facility_and_day_in_order(spark, typed_visits):
    assert as_tuples(visit_type_daily(spark, typed_visits)) == [
        (HOME_FACILITY_CODE, "2026-03-23", 1, 1, 2),
        ("10001", "2026-04-01", 0, 0, 0),
        ("10001", "2026-04-02", 0, 0, 0),
        ("10001", "2026-05-02", 1, 0, 0),
    ]


def test_visit_type_codes_and_period_are_configurable(spark, typed_visits):
    day = date(2026, 4, 1)
    counts_df = visit_type_daily(spark, typed_visits, today=day, start=day, codes=["1"])
    assert [row.asDict() for row in counts_df.collect()] == [
        {"hoscode": "10001", "visit_date": "2026-04-01", "visit_type_1": 1}
    ]
    assert visit_type_daily(spark, typed_visits, today=date(2026, 1, 1)).isEmpty()


class Visit(NamedTuple):
    days_ago: int
    lines: str = "A:30"
    codes: tuple[str, ...] = ("I10",)
    procedure: bool = False
    number: int | None = None


def twice(days_ago: int, **shared_fields) -> list[Visit]:
    return [Visit(days_ago, **shared_fields), Visit(days_ago + 30, **shared_fields)]


MANY_CODES = ("I10", *(f"Z{i}" for i in range(60)))

# Maps each case to (the patient's visits, the expected repeat dates as days before today).
PATIENT_CASES = {
    "today is included": (twice(0), [0]),
    "so is the fifteenth day": (twice(14), [14]),
    "the sixteenth day is not": (twice(15), []),
    "nor is tomorrow": (twice(-1), []),
    "a gap of 20 days counts": ([Visit(1), Visit(21)], [1]),
    "a gap of 19 days does not": ([Visit(1), Visit(20)], []),
    "a gap of 100 days counts": ([Visit(1), Visit(101)], [1]),
    "a gap of 101 days does not": ([Visit(1), Visit(102)], []),
    "the oldest line that can matter is read": ([Visit(14), Visit(114)], [14]),
    "a nearer visit is skipped": ([Visit(2), Visit(12, "B:5"), Visit(32)], [2]),
    "only the latest candidate is compared": (
        [Visit(2), Visit(32, "B:5"), Visit(62)],
        [],
    ),
    "split lines are summed": ([Visit(3, "A:10 A:20"), Visit(33)], [3]),
    "quantities must agree": ([Visit(3, "A:60"), Visit(33)], []),
    "other charges are ignored": ([Visit(3, "A:30 fee:1"), Visit(33)], [3]),
    "order and repeated codes do not matter": (
        [
            Visit(4, "B:5 A:30", ("I10", "E119", "I10")),
            Visit(34, "A:30 B:5", ("E119", "I10")),
        ],
        [4],
    ),
    "all diagnoses must agree": ([Visit(4, codes=("I10", "E785")), Visit(34)], []),
    "a procedure excludes the visit": ([Visit(5, procedure=True), Visit(35)], []),
    "but not the earlier one": ([Visit(5), Visit(35, procedure=True)], [5]),
    "a visit without drugs is no candidate": (
        [Visit(6), Visit(36, "fee:1"), Visit(66)],
        [6],
    ),
    "an uncoded candidate wins and fails": (
        [Visit(6), Visit(36, codes=()), Visit(66)],
        [],
    ),
    "two visits on a day count once": ([Visit(7), Visit(7), Visit(37)], [7]),
    "a patient counts on each day": ([Visit(8), Visit(9), Visit(39)], [8, 9]),
    "other diseases are not tested": (twice(10, codes=("J00",)), []),
    "a dotted code does not qualify": (twice(10, codes=("E11.9",)), []),
    "nor does one in lower case": (twice(10, codes=("i10 ",)), []),
    "nor one with a line feed": (twice(10, codes=("I10\n",)), []),
    "one cohort code is enough": (twice(10, codes=("E1190", "J00")), [10]),
    "empty contents equal nothing": (twice(11, lines="A:"), []),
    "a drug without quantity drops out": ([Visit(11, "A:30 B:"), Visit(41)], [11]),
    "an empty candidate wins and fails": ([Visit(12), Visit(42, "A:"), Visit(72)], []),
    "the greatest visit number wins a tie": (
        [Visit(12), Visit(42, "B:5"), Visit(42)],
        [12],
    ),
    "a zero quantity stays": ([Visit(0, "A:30 B:0"), Visit(30)], []),
    "of two billing days the later counts": (
        [Visit(0), Visit(1, number=0), Visit(31)],
        [0],
    ),
    "unless only the earlier has a pair": (
        [Visit(0), Visit(1, number=0), Visit(101)],
        [1],
    ),
    "a separator in a code fools nothing": (
        [Visit(2, codes=("I10", "J00, J01")), Visit(32, codes=("I10", "J00", "J01"))],
        [],
    ),
    "long diagnosis sets can agree": (twice(9, codes=MANY_CODES), [9]),
    "and differ at their end": (
        [Visit(9, codes=(*MANY_CODES, "ZZ")), Visit(39, codes=MANY_CODES)],
        [],
    ),
}


def make_clinical_rows(
    visits_by_patient: dict[str, list[Visit]], hcode: str | None = None
) -> dict[str, list]:
    tables = {"opitemrece": [], "ovstdiag": [], "doctor_operation": []}
    for hn, visits in visits_by_patient.items():
        for index, visit in enumerate(visits):
            visit_number = index if visit.number is None else visit.number
            key = {"hcode": hcode, "hn": hn, "vn": f"{hn} {visit_number}"}
            for icode, qty in (line.split(":") for line in visit.lines.split()):
                line_item = {
                    "vstdate": TODAY - timedelta(visit.days_ago),
                    "icode": icode,
                }
                tables["opitemrece"].append(
                    key | line_item | {"qty": Decimal(qty) if qty else None}
                )
            tables["ovstdiag"] += [key | {"icd10": code} for code in visit.codes]
            tables["doctor_operation"] += [key] * visit.procedure
    tables["doctor_operation"].append({"vn": None})
    for rows in tables.values():
        Random(0).shuffle(rows)
    return tables | {"drugitems": [{"icode": "A"}, {"icode": "A"}, {"icode": "B"}]}


@pytest.fixture(scope="module")
def patients(tmp_path_factory):
    visits_by_patient = {name: visits for name, (visits, _) in PATIENT_CASES.items()}
    return write_tables(
        tmp_path_factory.mktemp("patients"), **make_clinical_rows(visits_by_patient)
    )


@pytest.fixture(scope="module")
def repeats(spark, patients):
    return repeat_visits(spark, patients, RESTATED_PERIOD).collect()


@pytest.mark.parametrize("rule", PATIENT_CASES)
def test_repeat_rule(repeats, rule):
    days_ago = {
        (TODAY - repeat.vstdate).days for repeat in repeats if repeat.hn == rule
    }
    assert sorted(days_ago) == PATIENT_CASES[rule][1]


def test_summary_counts_patients_for_last_15_days_newest_first(spark, patients):
    assert as_tuples(remed_summary(spark, patients)) == [
        (
            HOME_FACILITY_CODE,
            str(TODAY - timedelta(days_ago)),
            sum(days_ago in days for _, days in PATIENT_CASES.values()),
        )
        for days_ago in range(15)
    ]


@pytest.mark.parametrize(
    ("rules", "also_counted"),
    [
        (RepeatRules(code_reading="folded"), {"nor does one in lower case"}),
        (RepeatRules(cohort="I10|J00"), {"other diseases are not tested"}),
        (RepeatRules(lookback=Lookback(19, 100)), {"a gap of 19 days does not"}),
    ],
)
def test_repeat_rules_are_configurable(spark, patients, repeats, rules, also_counted):
    counted_patients = {
        row.hn
        for row in repeat_visits(spark, patients, RESTATED_PERIOD, rules).collect()
    }
    assert counted_patients == {row.hn for row in repeats} | also_counted


def test_invalid_parameters_raise_value_error(spark, patients):
    with pytest.raises(ValueError, match="at least one day"):
        remed_summary(spark, patients, days=0)
    with pytest.raises(ValueError, match="min_gap"):
        Lookback(0, 100)
    with pytest.raises(ValueError, match="codes can be read"):
        RepeatRules(code_reading="loosely")


def test_patient_and_visit_numbers_are_scoped_to_facility(spark, tmp_path):
    home_tables = make_clinical_rows({"P": twice(0)})
    other_tables = make_clinical_rows(
        {"P": [Visit(0, "B:1", ("J00",), procedure=True)]}, hcode="10001"
    )
    pooled_source = write_tables(
        tmp_path,
        **{name: home_tables[name] + other_tables[name] for name in home_tables},
    )
    counts = remed_by_facility(spark, pooled_source).toArrow()
    assert counts.num_rows == 30
    assert [row for row in as_tuples(counts) if row[2]] == [
        (HOME_FACILITY_CODE, str(TODAY), 1)
    ]


def test_long_repeat_chain_resolves_to_origin_visit(spark, tmp_path):
    visits = [Visit(30 * month) for month in range(150)]
    chains_df = repeat_chains(
        spark, write_tables(tmp_path, **make_clinical_rows({"P": visits}))
    )
    assert_same_rows(
        chains_df.select("vn", "origin_vn", "chain_length", "days_unchanged"),
        [
            (f"P {month}", "P 149", 149 - month, 30 * (149 - month))
            for month in range(149)
        ],
    )
