"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from visitflow.plans.baskets_sql import IS_DRUG_LINE
from visitflow.plans.visit_types_sql import FACILITY, build_daily_counts_sql
from visitflow.warehouse.warehouse_sql import build_edited_visits_sql

EDITED_VISIT_COUNTS = f"""
    SELECT * REPLACE (visit_date::VARCHAR AS visit_date) FROM {build_daily_counts_sql(build_edited_visits_sql())}
"""

DRUG_TOTALS = f"""
    SELECT vstdate, icode, count(*) AS line_count, sum(qty)::DECIMAL(28, 4) AS total_qty
    FROM (SELECT DISTINCT * FROM opitemrece)
    WHERE {IS_DRUG_LINE} AND vstdate IS NOT NULL
    GROUP BY ALL
"""

UNCODED_VISITS = f"""
    SELECT DISTINCT visit_id, {FACILITY} AS hoscode, vn, loaded_at
    FROM ovst v
    WHERE NOT EXISTS (
        FROM ovstdiag d
        WHERE d.vn = v.vn AND icd10 <> ''
          AND d.loaded_at BETWEEN v.loaded_at - INTERVAL 24 HOUR AND v.loaded_at + INTERVAL 24 HOUR
    )
"""

DELIVERY_OUTAGES = """
    WITH failed AS (
        SELECT *, lag(sent_at) OVER (PARTITION BY sender_id, report_name ORDER BY sent_at)
                  AS previous
        FROM (SELECT DISTINCT * FROM post_receipts)
        WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299
    ),
    numbered AS (
        SELECT *, count(*) FILTER (sent_at > previous + INTERVAL 18 HOUR) OVER (
                   PARTITION BY sender_id, report_name ORDER BY sent_at
               ) AS outage
        FROM failed
    )
    SELECT sender_id, report_name, min(sent_at) AS started_at, max(sent_at) AS ended_at,
           count(*) AS failures, count(*) FILTER (status_code IS NULL) AS unreachable
    FROM numbered GROUP BY sender_id, report_name, outage
"""
