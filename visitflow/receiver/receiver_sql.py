"""DuckDB reference queries that provide expected results for the receiver job tests."""

from visitflow.delivery.delivery_sql import strict_json_sql
from visitflow.plans.visit_types_sql import (
    FACILITY,
    VISIT_TYPE_DAILY,
    build_calendar_sql,
)
from visitflow.reports import REMED, VISIT_TYPE, Report

_COUNTS = "visit_type_2, visit_type_3, visit_type_5"
_IN_PERIOD = "visit_date BETWEEN '2026-03-23' AND '2026-05-02'"
_KEY_WINDOW = (
    "PARTITION BY hoscode, visit_date ORDER BY received_at, request_id, record_no"
)


def _json_string_sql(name: str) -> str:
    return f"if(json_type(item, '$.{name}') = 'VARCHAR', item ->> '$.{name}', NULL) AS {name}"


def _count(name: str) -> str:
    json_type = f"json_type(item, '$.{name}')"
    number = f"try_cast(item ->> '$.{name}' AS DOUBLE)"
    return f"""
        CASE WHEN coalesce({json_type}, 'NULL') = 'NULL' THEN 0
             WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs({number}) < 1e12
             THEN trunc({number})::BIGINT END AS {name}"""


def _validated_records_sql(report: Report) -> str:
    return f"""(
    WITH bodies AS (
        SELECT *, CASE json_type(body) WHEN 'OBJECT' THEN [body] WHEN 'ARRAY' THEN body -> '$[*]'
                  END AS items
        FROM (SELECT *, {strict_json_sql("request_body")} AS body FROM api_requests)
        WHERE report_name = '{report.name}'
    ),
    split AS (
        SELECT request_id, received_at, generate_subscripts(items, 1)::INTEGER AS record_no,
               unnest(items) AS item
        FROM bodies
        UNION ALL
        SELECT request_id, received_at, 0, NULL FROM bodies WHERE coalesce(len(items), 0) = 0
    ),
    verdicts AS (
        SELECT *, CASE
            WHEN record_no = 0 THEN 'invalid_body'
            WHEN coalesce(item ->> '$.hoscode', '') = '' THEN 'missing_key'
            WHEN coalesce(item ->> '$.visit_date', '') = '' THEN 'missing_key'
            WHEN visit_date IS NULL OR length(visit_date) <> 10 THEN 'bad_date'
            WHEN try_cast(visit_date AS DATE)::VARCHAR IS DISTINCT FROM visit_date THEN 'bad_date'
            WHEN NOT EXISTS (FROM hospital WHERE hospcode = hoscode) THEN 'unknown_facility'
            WHEN {" + ".join(report.counts)} IS NULL THEN 'bad_count'
            ELSE 'ok' END AS verdict
        FROM (
            SELECT *, {_json_string_sql("hoscode")}, {_json_string_sql("visit_date")},
                   {", ".join(map(_count, report.counts))}
            FROM split
        )
    )
    SELECT *, bool_or(verdict IN ('invalid_body', 'missing_key')) OVER (PARTITION BY request_id)
              AS request_rejected
    FROM verdicts
    )"""


def _accepted_records_sql(report: Report = VISIT_TYPE) -> str:
    return f"(FROM {_validated_records_sql(report)} WHERE verdict = 'ok' AND NOT request_rejected)"


def _stored(report: Report = VISIT_TYPE) -> str:
    return f"""(
        SELECT *, count(*) OVER same_key AS times_received,
               min(received_at) OVER same_key AS first_received_at
        FROM {_accepted_records_sql(report)}
        WINDOW same_key AS (PARTITION BY hoscode, visit_date)
        QUALIFY row_number() OVER ({_KEY_WINDOW}) = times_received
    )"""


RECEIVED_VISIT_TYPES = (
    f"SELECT hoscode, visit_date, {_COUNTS}, request_id FROM {_stored()}"
)

RECEIVED_VISIT_TYPES_WITH_TALLY = f"""
    SELECT hoscode, visit_date, {_COUNTS}, request_id, times_received, first_received_at
    FROM {_stored()}
"""

RECORD_VERDICTS = " UNION ALL ".join(
    f"SELECT request_id, record_no, verdict, request_rejected FROM {_validated_records_sql(report)}"
    for report in (VISIT_TYPE, REMED)
)

BOTH_REPORTS = f"""
    WITH v AS {_stored()}, r AS {_stored(REMED)}
    SELECT hoscode, visit_date, {_COUNTS}, count_case_dx_rx_same_prev_vst,
           greatest(v.received_at, r.received_at) AS updated_at
    FROM v FULL JOIN r USING (hoscode, visit_date)
"""

REQUEST_VERDICTS = f"""
    WITH replayed AS (
        SELECT request_id, record_no, row_number() OVER ({_KEY_WINDOW}) AS nth FROM {_accepted_records_sql()}
    )
    SELECT request_id, if(request_rejected, 400, 200) AS status_code,
           min(verdict) FILTER (verdict IN ('invalid_body', 'missing_key')) AS error_kind,
           count(nth) AS records_processed,
           count(*) FILTER (nth IS NULL AND NOT request_rejected) AS records_skipped,
           count(*) FILTER (nth = 1) AS rows_added, count(*) FILTER (nth > 1) AS rows_replaced
    FROM {_validated_records_sql(VISIT_TYPE)} LEFT JOIN replayed USING (request_id, record_no)
    GROUP BY request_id, request_rejected
"""

RESTATEMENT_HISTORY = f"""
    SELECT hoscode, visit_date, row_number() OVER ({_KEY_WINDOW})::INTEGER AS version_no, {_COUNTS},
           request_id, received_at AS valid_from, lead(received_at) OVER ({_KEY_WINDOW}) AS valid_to
    FROM (
        FROM {_accepted_records_sql()}
        QUALIFY lag([{_COUNTS}]) OVER ({_KEY_WINDOW}) IS DISTINCT FROM [{_COUNTS}]
    )
"""

RECONCILED_COUNTS = f"""
    SELECT hoscode, visit_date,
           CASE WHEN NOT received THEN 'not_received' WHEN NOT computed THEN 'not_in_source'
                WHEN [diff_2, diff_3, diff_5] = [0, 0, 0] THEN 'equal'
                ELSE 'differs' END AS finding,
           diff_2, diff_3, diff_5
    FROM (
        SELECT hoscode, visit_date,
               s.visit_type_2 IS NOT NULL AS computed, r.visit_type_2 IS NOT NULL AS received,
               coalesce(s.visit_type_2, 0) - coalesce(r.visit_type_2, 0) AS diff_2,
               coalesce(s.visit_type_3, 0) - coalesce(r.visit_type_3, 0) AS diff_3,
               coalesce(s.visit_type_5, 0) - coalesce(r.visit_type_5, 0) AS diff_5
        FROM ({VISIT_TYPE_DAILY}) s
        FULL JOIN (FROM {_stored()} WHERE {_IN_PERIOD}) r USING (hoscode, visit_date)
    )
"""

CORRECTIONS = f"""
    WITH compared AS ({RECONCILED_COUNTS}), computed AS ({VISIT_TYPE_DAILY})
    SELECT hoscode, visit_date, coalesce(visit_type_2, 0) AS visit_type_2,
           coalesce(visit_type_3, 0) AS visit_type_3, coalesce(visit_type_5, 0) AS visit_type_5
    FROM compared LEFT JOIN computed USING (hoscode, visit_date)
    WHERE hoscode IN (SELECT hospcode FROM hospital)
      AND (finding = 'not_received' OR [diff_2, diff_3, diff_5] <> [0, 0, 0])
"""

MISSING_REPORT_DAYS = f"""
    WITH missing AS (
        SELECT hospcode, day,
               day - row_number() OVER (PARTITION BY hospcode ORDER BY day)::INTEGER AS run
        FROM (FROM hospital, {build_calendar_sql("2026-03-23")})
        ANTI JOIN {_stored()} ON hoscode = hospcode AND visit_date = day::VARCHAR
    )
    SELECT hospcode AS hoscode, min(day) AS gap_start, max(day) AS gap_end,
           count(DISTINCT day)::INTEGER AS gap_days, count(seen) AS source_visits
    FROM missing
    LEFT JOIN (SELECT {FACILITY} AS facility, vstdate::DATE AS seen FROM ovst)
      ON facility = hospcode AND seen = day
    GROUP BY hospcode, run
"""

RECEIVED_COUNT_ANOMALIES = f"""
    WITH days AS (
        SELECT hoscode, visit_date, isodow(try_cast(visit_date AS DATE)) > 5 AS weekend,
               visit_type_2 + visit_type_3 + visit_type_5 AS day_total
        FROM {_stored()} WHERE {_IN_PERIOD}
    ),
    usual AS (
        SELECT hoscode, weekend, median(day_total) AS usual_total
        FROM days GROUP BY ALL HAVING count(*) >= 5
    ),
    spreads AS (
        SELECT hoscode, weekend, usual_total, median(abs(day_total - usual_total)) AS spread
        FROM days JOIN usual USING (hoscode, weekend) GROUP BY ALL
    )
    SELECT hoscode, visit_date, day_total, usual_total, spread,
           (day_total - usual_total) / greatest(spread, 1) AS score
    FROM days JOIN spreads USING (hoscode, weekend) WHERE abs(score) > 5
"""
