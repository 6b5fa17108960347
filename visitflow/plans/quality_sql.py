"""DuckDB reference queries used by the tests to verify the data quality jobs."""

from visitflow.plans.visit_types_sql import FACILITY
from visitflow.sources.schemas import ROW_ID_COLUMNS

_FIRST_DAY_OF_VISIT = "(SELECT min(vstdate)::DATE FROM ovst WHERE ovst.vn = t.vn)"

LATE_ARRIVAL_PROFILE = f"""
    WITH lags (table_name, hcode, days) AS (
        SELECT 'ovst', hcode, loaded_at::DATE - vstdate::DATE FROM ovst
        UNION ALL
        SELECT 'opitemrece', hcode, loaded_at::DATE - vstdate FROM opitemrece
        UNION ALL
        SELECT 'ovstdiag', hcode, loaded_at::DATE - {_FIRST_DAY_OF_VISIT} FROM ovstdiag t
        UNION ALL
        SELECT 'doctor_operation', hcode, loaded_at::DATE - {_FIRST_DAY_OF_VISIT}
        FROM doctor_operation t
    )
    SELECT table_name, {FACILITY} AS hoscode,
           CASE WHEN days >= 15 THEN 'too_late' WHEN days >= 1 THEN 'restated'
                WHEN days = 0 THEN 'same_day' WHEN days < 0 THEN 'future'
                ELSE 'undated' END AS lag_class,
           count(*) AS row_count, avg(days) AS mean_lag_days, max(days)::INTEGER AS max_lag_days
    FROM lags GROUP BY 1, 2, 3
"""

_DATED = ("ovst", "opitemrece")
_DETAILS = ("opitemrece", "ovstdiag", "doctor_operation")
_CHECKS = (
    ("repeated_row", ROW_ID_COLUMNS, "copy_no > 1"),
    ("missing_vn", ROW_ID_COLUMNS, "coalesce(vn, '') = ''"),
    (
        "unregistered_hcode",
        ROW_ID_COLUMNS,
        "hcode <> '' AND hcode NOT IN (SELECT hospcode FROM hospital)",
    ),
    (
        "orphan_vn",
        _DETAILS,
        "vn IS NOT NULL AND NOT EXISTS (FROM ovst WHERE ovst.vn = t.vn)",
    ),
    ("missing_hn", _DATED, "coalesce(hn, '') = ''"),
    ("bad_date", _DATED, "vstdate IS NULL OR vstdate::DATE > loaded_at::DATE"),
    ("bad_qty", ["opitemrece"], "coalesce(qty, 0) <= 0"),
    (
        "vn_on_several_dates",
        ["opitemrece"],
        "vn IN (SELECT vn FROM opitemrece GROUP BY vn HAVING count(DISTINCT vstdate) > 1)",
    ),
    (
        "bad_icd10",
        ["ovstdiag"],
        "NOT regexp_full_match(coalesce(icd10, ''), '[A-Z][0-9]{2,4}')",
    ),
)

SOURCE_QUALITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS row_count,
           count(*) FILTER ({failure_condition}) AS flawed_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY {ROW_ID_COLUMNS[table]}) AS copy_no FROM {table}) t
    """ for check_name, tables, failure_condition in _CHECKS for table in tables)
