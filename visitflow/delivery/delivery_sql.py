"""DuckDB reference queries that the tests use to verify the delivery jobs' results."""

from visitflow.plans.repeats_sql import REMED_SUMMARY
from visitflow.plans.visit_types_sql import (
    FACILITY,
    VISIT_TYPE_DAILY,
    build_calendar_sql,
)


def strict_json_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as strict JSON, yielding null if it is invalid.

    DuckDB's own validation accepts NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END::JSON"
    )


def _count(column: str) -> str:
    return rf"""
        CASE WHEN coalesce({column}, '') = '' THEN 0
             WHEN regexp_full_match({column}, ' *-?[0-9]{{1,12}}(\.[0-9]+)? *')
             THEN split_part(trim({column}), '.', 1)::BIGINT END AS {column}"""


NORMALIZED_REPORT_ROWS = f"""
    SELECT *, CASE WHEN '' IN (coalesce(hoscode, ''), coalesce(visit_date, '')) THEN 'missing_key'
                   WHEN visit_type_2 + visit_type_3 + visit_type_5 IS NULL THEN 'bad_count'
              END AS problem
    FROM (
        SELECT row_id, batch_id, hoscode, visit_date,
               {_count("visit_type_2")}, {_count("visit_type_3")}, {_count("visit_type_5")}
        FROM report_rows
    )
"""

VALID_BATCH_ROWS = f"""(
    FROM ({NORMALIZED_REPORT_ROWS}) QUALIFY count(problem) OVER (PARTITION BY batch_id) = 0
)"""

_RECORD_JSON = "to_json(struct_pack(hoscode, visit_date, visit_type_2, visit_type_3, visit_type_5))"

BATCH_PAYLOADS = f"""
    SELECT batch_id, count(*) AS records,
           min(row_id) FILTER (problem IS NOT NULL) AS first_bad_row_id,
           CASE WHEN count(problem) = 0
                THEN '[' || string_agg({_RECORD_JSON}, ',' ORDER BY row_id) || ']' END AS payload
    FROM ({NORMALIZED_REPORT_ROWS}) GROUP BY batch_id
"""

DELIVERED_BATCH_TOTALS = f"""
    SELECT batch_id, count(*) AS records, sum(visit_type_2)::BIGINT AS visit_type_2,
           sum(visit_type_3)::BIGINT AS visit_type_3, sum(visit_type_5)::BIGINT AS visit_type_5
    FROM {VALID_BATCH_ROWS} GROUP BY batch_id
"""

TELEMEDICINE_RECORDS = f"""
    SELECT {FACILITY} AS hoscode, vstdate::DATE::VARCHAR AS visit_date,
           0::BIGINT AS visit_type_2, 0::BIGINT AS visit_type_3, count(*) AS visit_type_5
    FROM ovst SEMI JOIN (FROM ovstist WHERE export_code = '5') USING (ovstist)
    WHERE vstdate IS NOT NULL GROUP BY 1, 2
"""

_ALL_HAVE_HOSCODE = "count(*) = count(nullif(hoscode, ''))"

DRY_RUN_PAYLOADS = rf"""
    SELECT 'visit_type' AS report_name, count(*) AS records,
           CASE WHEN {_ALL_HAVE_HOSCODE}
                THEN concat('[', string_agg({_RECORD_JSON}, ',' ORDER BY hoscode, visit_date), ']')
           END AS payload
    FROM ({VISIT_TYPE_DAILY})
    UNION ALL
    SELECT 'remed', count(*),
           CASE WHEN {_ALL_HAVE_HOSCODE} THEN e'[\n' || string_agg(concat(
               e'  {{\n    "hoscode": ', to_json(hoscode), e',\n    "visit_date": "', visit_date,
               e'",\n    "count_case_dx_rx_same_prev_vst": ', count_case_dx_rx_same_prev_vst,
               e'\n  }}'), e',\n' ORDER BY visit_date DESC) || e'\n]'
           END
    FROM ({REMED_SUMMARY})
"""

JOB_OUTCOMES = f"""
    SELECT receiver, report_name, records,
           CASE WHEN payload <> '[]' THEN answer END AS status_code,
           CASE WHEN payload = '[]' THEN 0
                WHEN payload IS NULL OR answer IS NULL THEN 1
                WHEN answer = 400 AND report_name = 'visit_type' THEN 1
                ELSE 0 END AS exit_code
    FROM (
        SELECT *, unnest(['accepting', 'rejecting', 'unreachable']) AS receiver,
               unnest([200, 400, NULL]) AS answer
        FROM ({DRY_RUN_PAYLOADS})
    )
"""

JSON_LINES = r"""
    SELECT line_id, concat(
        '{"hn":', coalesce(to_json(hn), 'null'), ',"vn":', coalesce(to_json(vn), 'null'),
        ',"vstdate":', coalesce(to_json(vstdate), 'null'),
        ',"icode":', coalesce(to_json(icode), 'null'),
        ',"qty":', coalesce(rtrim(rtrim(qty::VARCHAR, '0'), '.'), 'null'),
        ',"unitprice":', coalesce(rtrim(rtrim(unitprice::VARCHAR, '0'), '.'), 'null'),
        ',"loaded_at":"', replace(strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '"}'
    ) AS json_line
    FROM opitemrece
"""

_PARSED_RESPONSES = f"""(
    SELECT *, CASE WHEN coalesce(response_body, '') = '' THEN 'empty'
                   WHEN reply IS NULL THEN 'text' ELSE 'json' END AS body_kind
    FROM (SELECT DISTINCT *, {strict_json_sql("response_body")} AS reply FROM post_receipts)
)"""


def _response_string_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(reply, '{path}') = 'VARCHAR' THEN reply ->> '{path}' END"
    )


def _response_integer_sql(path: str) -> str:
    is_integer = f"json_type(reply, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(reply ->> '{path}' AS BIGINT) END"


DECODED_RECEIPTS = f"""
    SELECT receipt_id, status_code, body_kind, {_response_integer_sql("$.code")} AS reply_code,
           {_response_string_sql("$.status")} AS reply_status, {_response_string_sql("$.message")} AS reply_message,
           {_response_integer_sql("$.data.affectedRows")} AS affected_rows,
           {_response_integer_sql("$.data.recordsProcessed")} AS records_processed
    FROM {_PARSED_RESPONSES}
"""

DELIVERY_OUTCOMES = f"""
    SELECT hoscode, report_name, sent_at::DATE AS sent_date, count(*) AS attempts,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'silent') AS silent,
           count(*) FILTER (outcome IS NULL) AS delivered
    FROM (
        SELECT *, status_code NOT BETWEEN 200 AND 299 AS refused,
               CASE WHEN status_code IS NULL THEN 'failed'
                    WHEN report_name = 'visit_type' AND (refused OR body_kind = 'text')
                        THEN 'failed'
                    WHEN refused OR {_response_string_sql("$.status")} = 'error' THEN 'silent' END AS outcome
        FROM {_PARSED_RESPONSES}
    )
    GROUP BY ALL
"""

MISSED_SYNC_SLOTS = f"""
    WITH slots AS (
        SELECT unnest([day + TIME '07:30', day + TIME '16:00']) AS due FROM {build_calendar_sql("2026-04-18")}
    ),
    channels AS (
        SELECT DISTINCT sender_id, unnest(['visit_type', 'remed']) AS report_name FROM post_receipts
    ),
    states AS (
        SELECT c.sender_id, c.report_name, due, count(receipt_id) > 0 AS tried,
               count(*) FILTER (status_code BETWEEN 200 AND 299) > 0 AS worked
        FROM (FROM channels, slots) c
        LEFT JOIN post_receipts r ON r.sender_id = c.sender_id AND r.report_name = c.report_name
         AND sent_at >= due AND sent_at < due + INTERVAL 1 HOUR
        GROUP BY ALL
    ),
    stretches AS (
        SELECT *, count(*) FILTER (NOT worked) OVER (
                   PARTITION BY sender_id, report_name, worked_so_far
               ) AS stretch
        FROM (
            SELECT *, count(*) FILTER (worked) OVER (
                       PARTITION BY sender_id, report_name ORDER BY due
                   ) AS worked_so_far
            FROM states
        )
    )
    SELECT sender_id, report_name, count(*) FILTER (worked)::INTEGER AS served,
           count(*) FILTER (tried AND NOT worked)::INTEGER AS failed,
           count(*) FILTER (NOT tried)::INTEGER AS missed, max(stretch)::INTEGER AS longest_unserved
    FROM stretches GROUP BY ALL
"""
