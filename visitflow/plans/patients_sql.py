"""DuckDB reference queries that the tests use to validate the patient jobs."""

from visitflow.plans.baskets_sql import (
    BASKETS,
    IS_CHRONIC,
    IS_DIABETES,
    IS_HYPERTENSION,
)
from visitflow.plans.visit_types_sql import FACILITY, build_calendar_sql

DAILY_DISTINCT_PATIENTS = f"""
    SELECT hospcode AS hoscode, day AS visit_date,
           count(DISTINCT hn) FILTER (seen = day) AS patients, count(DISTINCT hn) AS patients_15d
    FROM (FROM hospital, {build_calendar_sql("2025-08-01")})
    LEFT JOIN (SELECT {FACILITY} AS facility, hn, vstdate::DATE AS seen FROM ovst)
      ON facility = hospcode AND seen BETWEEN day - 14 AND day
    GROUP BY ALL
"""

DISTINCT_PATIENTS_BY_GRAIN = f"""
    SELECT grain, CASE WHEN grain LIKE 'facility%' THEN facility END AS hoscode,
           CASE WHEN grain LIKE '%month' THEN date_trunc('month', vstdate)::DATE END AS visit_month,
           count(*) AS visits, count(DISTINCT hn) AS patients
    FROM (
        SELECT *, {FACILITY} AS facility,
               unnest(['facility_month', 'facility', 'month', 'total']) AS grain
        FROM ovst WHERE hn IS NOT NULL AND vstdate IS NOT NULL
    )
    GROUP BY ALL
"""

CHRONIC_PATIENT_REGISTER = f"""
    SELECT hn, bool_or({IS_HYPERTENSION}) AS hypertension, bool_or({IS_DIABETES}) AS diabetes,
           min(vstdate) FILTER ({IS_CHRONIC}) AS first_cohort_date,
           count(DISTINCT vstdate) FILTER ({IS_CHRONIC}) AS cohort_days,
           max(vstdate) AS last_basket_date, DATE '2026-05-02' - max(vstdate) > 100 AS lapsed
    FROM {BASKETS} LEFT JOIN ovstdiag USING (vn)
    WHERE vstdate <= DATE '2026-05-02'
    GROUP BY hn HAVING cohort_days > 0
"""

ENTANGLED_PATIENT_NUMBERS = """
    WITH RECURSIVE uses AS (
        FROM (SELECT hn, vn FROM ovst UNION SELECT hn, vn FROM opitemrece)
        WHERE hn <> '' AND vn <> ''
    ),
    ties AS (SELECT a.hn, b.hn AS other, vn FROM uses a JOIN uses b USING (vn) WHERE a.hn <> b.hn),
    reached AS (
        SELECT hn, hn AS start FROM ties GROUP BY hn HAVING hn < min(other)
        UNION
        SELECT other, start FROM reached JOIN ties USING (hn) WHERE other > start
    ),
    grouped AS (SELECT hn, min(start) AS group_hn FROM reached GROUP BY hn)
    SELECT hn, group_hn, count(*) OVER (PARTITION BY group_hn) AS group_size,
           (SELECT count(DISTINCT vn) FROM ties WHERE ties.hn = grouped.hn) AS shared_visits
    FROM grouped
"""
