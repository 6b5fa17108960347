"""Tests comparing sketch estimates and samples with exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import as_tuples, run_sql
from visitflow.plans.baskets_sql import DRUG_BASKETS
from visitflow.plans.patients import approx_distinct_patients
from visitflow.plans.patients_sql import DISTINCT_PATIENTS_BY_GRAIN
from visitflow.plans.prescriptions import approx_common_baskets
from visitflow.plans.repeats import repeat_audit_sample
from visitflow.plans.repeats_sql import COMPARED_PAIRS
from visitflow.sinks.stored_table import StoredTable


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_patients_is_within_tolerance_at_every_grain(
    spark, folder, tmp_path
):
    exact_counts = {
        row[:3]: row[3:]
        for row in as_tuples(run_sql(folder, DISTINCT_PATIENTS_BY_GRAIN))
    }
    estimates = as_tuples(approx_distinct_patients(spark, folder, str(tmp_path)))
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for *group_key, visits, patients in estimates:
        expected_visits, expected_patients = exact_counts[tuple(group_key)]
        assert visits == expected_visits
        assert patients == pytest.approx(expected_patients, rel=0.03)
    sketches_df = StoredTable(spark, str(tmp_path)).read()
    assert sketches_df.filter("length(sketch) > 17000").isEmpty()


def assert_heavy_hitters(
    estimates: list[tuple], exact_counts: Counter, one_in: int
) -> None:
    total = exact_counts.total()
    assert {item for item, n in exact_counts.items() if n * one_in >= total} <= {
        row[0] for row in estimates
    }
    for signature, estimated_count, total_baskets in estimates:
        assert total_baskets == total
        assert exact_counts[signature] >= total / (2 * one_in)
        assert abs(estimated_count - exact_counts[signature]) <= total / (2 * one_in)


def test_approx_common_baskets_finds_heavy_hitters(spark, folder):
    exact_counts = Counter(
        run_sql(folder, DRUG_BASKETS)["signature"].drop_null().to_pylist()
    )
    assert_heavy_hitters(
        as_tuples(approx_common_baskets(spark, folder)), exact_counts, 1000
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    line_items_df = spark.range(60_000).selectExpr(
        "'P' AS hn",
        "id AS vn",
        "CAST(NULL AS DATE) AS vstdate",
        "'A' AS icode",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 WHEN id % 3 > 0 THEN id END qty",
    )
    exact_counts = Counter(
        f"A:{qty}.0000" for (qty,) in as_tuples(line_items_df.select("qty").dropna())
    )
    tables = {"opitemrece": line_items_df, "drugitems": line_items_df.limit(1)}
    assert_heavy_hitters(
        as_tuples(approx_common_baskets(spark, tables, one_in=100)), exact_counts, 100
    )


def test_audit_sample_fills_every_stratum_with_valid_pairs(spark, folder):
    strata = {
        (hn, vn): (day.replace(day=1), is_repeat)
        for hn, vn, day, is_repeat in as_tuples(run_sql(folder, COMPARED_PAIRS))
    }
    stratum_sizes = Counter(strata.values())
    sampled = as_tuples(repeat_audit_sample(spark, folder))
    assert len({row[:2] for row in sampled}) == len(sampled)
    assert all(
        strata[row[:2]] == row[2:4] and stratum_sizes[row[2:4]] == row[4]
        for row in sampled
    )
    assert Counter(row[2:4] for row in sampled) == {
        key: min(n, 50) for key, n in stratum_sizes.items()
    }
