"""Tests for pooling facility extracts. All facilities and patients are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.building import TODAY, PowerCut, power_cut, write_tables
from tests.comparing import as_tuples, assert_same_rows
from tests.test_report_rules import Visit, make_clinical_rows, twice
from visitflow.cli import main
from visitflow.plans.repeats import remed_by_facility
from visitflow.sources.pooling import FacilityPool, read_extracts


def write_facility_extract(
    extract_dir: Path, facility_code: str | None, visits: list[Visit]
) -> str:
    tables = make_clinical_rows({"P": visits}, hcode="overwritten")
    tables["doctor_operation"] = [
        row for row in tables["doctor_operation"] if row["vn"]
    ]
    return write_tables(
        extract_dir,
        opdconfig=[] if facility_code is None else [{"hospitalcode": facility_code}],
        **tables,
    )


def test_extracts_replace_facility_data_idempotently_in_any_load_order(spark, tmp_path):
    lookup_source = write_facility_extract(tmp_path / "1/a", "10001", twice(0))
    write_facility_extract(tmp_path / "1/b", "10002", [Visit(0, procedure=True)])
    write_facility_extract(tmp_path / "2/b again", "10002", twice(3))
    for name, facility_code in [
        ("nameless", None),
        ("blank", ""),
        ("twin", "10001"),
        ("other", "10001"),
    ]:
        write_facility_extract(tmp_path / "2" / name, facility_code, [Visit(0)])
    pool = FacilityPool(spark, f"{tmp_path}/pool")

    def load_extracts(load_id: int) -> None:
        pool.load(read_extracts(spark, f"{tmp_path}/{load_id}"), load_id)

    main(
        [
            "pool",
            "--extracts",
            f"{tmp_path}/1",
            "--load",
            "1",
            "--target",
            f"{tmp_path}/pool",
        ]
    )
    assert ("doctor_operation", "10002", 1, 1) in as_tuples(pool.contents())
    with pytest.raises(PowerCut), power_cut(after_commits=4):
        load_extracts(2)
    for load_id in (2, 1, 3):
        load_extracts(load_id)

    assert_same_rows(
        pool.contents(),
        [
            (table, f"1000{n}", 2, n)
            for table in ("opitemrece", "ovstdiag")
            for n in (1, 2)
        ],
    )
    rejection_reasons = dict(
        as_tuples(pool.set_aside.read().select("extract", "reason"))
    )
    assert rejection_reasons == {
        **dict.fromkeys(["nameless", "blank"], "no_facility"),
        **dict.fromkeys(["twin", "other"], "same_facility"),
    }
    counts_df = remed_by_facility(spark, pool.tables(lookup_source))
    nonzero_counts = [row for row in as_tuples(counts_df) if row[2]]
    assert sorted(nonzero_counts) == [
        ("10001", str(TODAY), 1),
        ("10002", "2026-04-29", 1),
    ]
