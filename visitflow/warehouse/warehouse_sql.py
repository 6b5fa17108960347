"""DuckDB reference queries that the tests use to verify the warehouse jobs' stored tables."""

from visitflow.delivery.delivery_sql import VALID_BATCH_ROWS
from visitflow.plans.baskets_sql import IS_CHRONIC
from visitflow.plans.repeats_sql import build_summary_sql
from visitflow.plans.visit_types_sql import FACILITY, build_daily_counts_sql

# Maps each run timestamp to the start date of its 15-day window.
_WINDOW_START_BY_RUN = {
    "2026-05-01 07:30:00": "2026-04-17",
    "2026-05-01 16:00:00": "2026-04-17",
    "2026-05-02 07:30:00": "2026-04-18",
    "2026-05-02 16:00:00": "2026-04-18",
}


def build_edited_visits_sql(predicate: str = "true") -> str:
    """Build a subquery applying each visit's latest edit. ``predicate`` filters both inputs."""
    return f"""(
        SELECT visit_id, hn, vn, if(edit_id IS NULL, v.hcode, e.hcode) AS hcode,
               if(edit_id IS NULL, v.vstdate, e.vstdate) AS vstdate,
               if(edit_id IS NULL, v.ovstist, e.ovstist) AS ovstist, edit_id
        FROM (FROM ovst WHERE {predicate}) v
        LEFT JOIN (
            SELECT DISTINCT ON (visit_id) * FROM ovst_edits WHERE {predicate}
            ORDER BY edited_at DESC, edit_id DESC
        ) e USING (visit_id)
        WHERE edit_kind IS DISTINCT FROM 'delete'
    )"""


def _latest_report_sql(queries_by_run: dict[str, str]) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{run_at}' AS refreshed_at FROM ({query})"
        for run_at, query in queries_by_run.items()
    )
    return f"""
        SELECT * REPLACE (visit_date::VARCHAR AS visit_date) FROM ({union_sql})
        QUALIFY refreshed_at = max(refreshed_at) OVER (PARTITION BY hoscode, visit_date)
    """


REFRESHED_VISIT_TYPES = _latest_report_sql(
    {
        run_at: build_daily_counts_sql(
            build_edited_visits_sql(f"loaded_at <= '{run_at}'"), last=run_at[:10]
        )
        for run_at in _WINDOW_START_BY_RUN
    }
)

REFRESHED_REMED_SUMMARY = _latest_report_sql(
    {
        run_at: build_summary_sql(window_start, run_at[:10], f"loaded_at <= '{run_at}'")
        for run_at, window_start in _WINDOW_START_BY_RUN.items()
    }
)

CURRENT_VISITS = f"""
    SELECT DISTINCT *,
           (SELECT count(DISTINCT edit_id) FROM ovst_edits WHERE visit_id = v.visit_id)
               AS edit_count
    FROM {build_edited_visits_sql()} v
"""

VISIT_SUMMARY = f"""
    SELECT visit_id, {FACILITY} AS hoscode, vstdate::DATE AS visit_date,
           (SELECT count(DISTINCT icode) FROM opitemrece JOIN drugitems USING (icode)
            WHERE vn = v.vn) AS drug_count,
           (SELECT coalesce(sum(qty::DECIMAL(24, 4) * unitprice), 0)
            FROM (SELECT DISTINCT * FROM opitemrece) WHERE vn = v.vn) AS billed_amount,
           (SELECT count(DISTINCT icd10) FROM ovstdiag WHERE vn = v.vn) AS diagnosis_count,
           EXISTS (FROM ovstdiag WHERE vn = v.vn AND {IS_CHRONIC}) AS in_cohort,
           EXISTS (FROM doctor_operation WHERE vn = v.vn) AS has_procedure
    FROM (SELECT DISTINCT * FROM ovst) v
"""

LANDING_ACCOUNT = """
    SELECT loaded_at::DATE AS load_date,
           CASE WHEN copy_no > 1 THEN 'copy' WHEN hn IS NULL THEN 'no_patient'
                WHEN vn IS NULL OR vstdate IS NULL THEN 'no_visit'
                WHEN icode IN (SELECT icode FROM drugitems) THEN 'drug'
                ELSE 'not_drug' END AS outcome,
           count(*) AS line_count, sum(qty)::DECIMAL(28, 4) AS total_qty
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS copy_no FROM opitemrece)
    GROUP BY 1, 2
"""

MERGED_BATCHES = f"""
    SELECT DISTINCT ON (hoscode, visit_date)
           hoscode, visit_date, visit_type_2, visit_type_3, visit_type_5, batch_id
    FROM {VALID_BATCH_ROWS} ORDER BY batch_id DESC, row_id DESC
"""
