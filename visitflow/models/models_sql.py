"""DuckDB reference queries that the tests use to verify model inputs and scored rows."""

from visitflow.plans.baskets_sql import BASKETS, IS_CHRONIC, IS_DRUG_LINE
from visitflow.plans.repeats_sql import search
from visitflow.plans.visit_types_sql import build_daily_counts_sql

HOLDOUT_PAIRS = f"""
    WITH {search("vstdate <= DATE '2026-05-02'")}
    SELECT hn, vn, vstdate, is_repeat FROM pairs WHERE vstdate >= DATE '2026-03-23'
"""

SCORED_BASKETS = f"""
    SELECT *, (SELECT bool_or({IS_CHRONIC}) FROM ovstdiag WHERE vn = b.vn) AS in_cohort
    FROM {BASKETS} b
    WHERE vn IS NOT NULL AND vstdate IS NOT NULL
      AND (vstdate >= DATE '2026-03-23' OR in_cohort IS NULL)
"""

CURRENT_DRUGS = f"""
    SELECT DISTINCT hn, icode FROM opitemrece
    WHERE {IS_DRUG_LINE} AND vstdate <= DATE '2026-05-02'
      AND vn IN (SELECT vn FROM ovstdiag WHERE {IS_CHRONIC})
    QUALIFY rank() OVER (PARTITION BY hn ORDER BY vstdate DESC, vn DESC) = 1
"""

VISIT_TYPE_SERIES = f"""
    SELECT hoscode, visit_date, unnest(['2', '3', '5']) AS export_code,
           unnest([visit_type_2, visit_type_3, visit_type_5]) AS visits
    FROM {build_daily_counts_sql(first="2025-08-01")}
"""
