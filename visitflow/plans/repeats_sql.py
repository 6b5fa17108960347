"""DuckDB reference queries used by the tests to verify the repeat-medication jobs.

They join every eligible basket to every candidate, which is easy to verify but too slow at scale.
"""

from visitflow.plans.baskets_sql import BASKETS, IS_CHRONIC, IS_DRUG_LINE
from visitflow.plans.visit_types_sql import FACILITY, HOME_FACILITY, build_calendar_sql

_WINDOW_START = "2026-04-18"
_WINDOW_FILTER = f"vstdate BETWEEN DATE '{_WINDOW_START}' AND DATE '2026-05-02'"
_HAS_DATE = "vstdate IS NOT NULL"
_DRUGS = (
    "array_to_string([concat(d.icode, ':', d.total) FOR d IN contents], '|') AS drugs"
)


def search(
    date_filter: str = _WINDOW_FILTER,
    variant: str = "0",
    visible: str = "true",
    code: str = "icd10",
    gaps: str = "20 AND 100",
    lines: str = "opitemrece",
) -> str:
    """Build the ``baskets``, ``tested`` and ``pairs`` CTEs for use in a ``WITH`` clause.

    The search runs separately for each value of ``variant``, on rows matching the ``visible``
    predicate.
    """

    def build_subquery(table: str) -> str:
        return f"(SELECT * FROM (SELECT *, {variant} AS variant FROM {table}) WHERE {visible})"

    return f"""
    filled AS (
        SELECT variant, hn, vn, vstdate,
               list(struct_pack(icode, total) ORDER BY icode) FILTER (total IS NOT NULL) AS contents
        FROM (
            SELECT variant, hn, vn, vstdate, icode, sum(qty) AS total
            FROM {build_subquery(lines)} WHERE {IS_DRUG_LINE} GROUP BY ALL
        )
        GROUP BY ALL
    ),
    coded AS (
        SELECT variant, vn, list(icd10 ORDER BY icd10) AS codes, bool_or({IS_CHRONIC}) AS chronic
        FROM (SELECT DISTINCT variant, vn, {code} AS icd10 FROM {build_subquery("ovstdiag")})
        WHERE icd10 IS NOT NULL GROUP BY ALL
    ),
    baskets AS (
        SELECT * FROM filled
        LEFT JOIN coded USING (variant, vn)
        LEFT JOIN (SELECT DISTINCT variant, vn, true AS operated FROM {build_subquery("doctor_operation")})
            USING (variant, vn)
    ),
    tested AS (SELECT * FROM baskets WHERE {date_filter} AND chronic AND operated IS NULL),
    pairs AS (
        SELECT DISTINCT ON (t.variant, t.hn, t.vn)
               t.*, e.vn AS prior_vn, e.vstdate AS prior_date, e.contents AS prior_contents,
               coalesce(t.codes = e.codes, false) AS same_codes,
               coalesce(t.codes = e.codes AND t.contents = e.contents, false) AS is_repeat
        FROM tested t
        JOIN baskets e
          ON e.variant = t.variant AND e.hn = t.hn AND t.vstdate - e.vstdate BETWEEN {gaps}
        ORDER BY e.vstdate DESC, e.vn DESC NULLS LAST, t.vstdate DESC
    )"""


def build_summary_sql(
    start: str = _WINDOW_START, end: str = "2026-05-02", visible: str = "true"
) -> str:
    """Build the report query for an inclusive date range, using only rows matching ``visible``."""
    return f"""
    WITH {search(f"vstdate BETWEEN DATE '{start}' AND DATE '{end}'", visible=visible)}
    SELECT {HOME_FACILITY} AS hoscode, day::VARCHAR AS visit_date,
           (SELECT count(DISTINCT hn) FROM pairs WHERE is_repeat AND vstdate = day)
               AS count_case_dx_rx_same_prev_vst
    FROM {build_calendar_sql(start, end)}
    """


REMED_SUMMARY = build_summary_sql()

REMED_BY_FACILITY = f"""
    WITH {search(variant=FACILITY)},
    facilities AS (SELECT {FACILITY} AS hoscode FROM opitemrece UNION SELECT hospcode FROM hospital)
    SELECT hoscode, day::VARCHAR AS visit_date,
           (SELECT count(DISTINCT hn) FROM pairs
            WHERE is_repeat AND vstdate = day AND variant = hoscode)
               AS count_case_dx_rx_same_prev_vst
    FROM facilities, {build_calendar_sql(_WINDOW_START)}
    WHERE hoscode IS NOT NULL
"""

COHORT_VISITS = f"""
    SELECT hn, vn, vstdate,
           string_agg(icd10, ', ' ORDER BY icd10) FILTER ({IS_CHRONIC}) AS cohort_codes,
           string_agg(icd10, ', ' ORDER BY icd10) AS diagnoses
    FROM {BASKETS}
    JOIN (SELECT DISTINCT vn, icd10 FROM ovstdiag) USING (vn)
    ANTI JOIN doctor_operation USING (vn)
    WHERE {_WINDOW_FILTER}
    GROUP BY ALL HAVING cohort_codes IS NOT NULL
"""

REPEAT_VISITS = f"""
    WITH {search(_HAS_DATE)}
    SELECT hn, vn, vstdate, prior_vn, prior_date, {_DRUGS},
           array_to_string(codes, ', ') AS diagnoses
    FROM pairs WHERE is_repeat
"""

REPEAT_SERIES = f"""
    WITH {search("vstdate BETWEEN DATE '2025-08-01' AND DATE '2026-05-02'")}
    SELECT *, repeat_patients / nullif(paired_patients, 0) AS repeat_share
    FROM (
        SELECT day AS visit_date,
               (SELECT count(DISTINCT hn) FROM tested WHERE vstdate = day) AS tested_patients,
               (SELECT count(DISTINCT hn) FROM pairs WHERE vstdate = day) AS paired_patients,
               (SELECT count(DISTINCT hn) FROM pairs WHERE vstdate = day AND is_repeat)
                   AS repeat_patients
        FROM {build_calendar_sql("2025-08-01")}
    )
"""

REMED_BY_VISIT_TYPE = f"""
    WITH {search("vstdate BETWEEN DATE '2026-03-23' AND DATE '2026-05-02'")},
    visits AS (
        SELECT DISTINCT ON (hn, vn) hn, vn, {FACILITY} AS hoscode,
               EXISTS (FROM ovstist k WHERE k.ovstist = v.ovstist AND export_code = '5') AS remote
        FROM ovst v ORDER BY visit_id DESC
    )
    SELECT hoscode, count(*) AS repeats, count(*) FILTER (remote) AS telemedicine_repeats,
           count(DISTINCT hn) FILTER (NOT remote) AS other_patients,
           count(*) FILTER (remote) / count(*) AS telemedicine_share
    FROM pairs JOIN visits USING (hn, vn) WHERE is_repeat GROUP BY hoscode
"""

REMED_CRITERIA_FUNNEL = f"""
    WITH {search()},
    judged AS (
        SELECT b.hn, b.vstdate,
               CASE WHEN b.codes IS NULL THEN 'no_diagnosis'
                    WHEN NOT b.chronic THEN 'not_in_cohort'
                    WHEN b.operated THEN 'procedure'
                    WHEN NOT EXISTS (
                        FROM baskets e
                        WHERE e.hn = b.hn AND b.vstdate - e.vstdate BETWEEN 20 AND 100
                    ) THEN 'no_earlier_basket'
                    WHEN p.vstdate <> b.vstdate THEN 'other_date_kept'
                    WHEN NOT p.same_codes THEN 'diagnoses_differ'
                    WHEN NOT p.is_repeat THEN 'drugs_differ'
                    ELSE 'repeat' END AS verdict
        FROM (FROM baskets WHERE {_WINDOW_FILTER}) b LEFT JOIN pairs p USING (hn, vn)
    ),
    cells AS (
        SELECT day, unnest([
            'no_diagnosis', 'not_in_cohort', 'procedure', 'no_earlier_basket', 'other_date_kept',
            'diagnoses_differ', 'drugs_differ', 'repeat'
        ]) AS outcome
        FROM {build_calendar_sql(_WINDOW_START)}
    )
    SELECT day AS visit_date, outcome, count(hn) AS baskets, count(DISTINCT hn) AS patients
    FROM cells LEFT JOIN judged ON vstdate = day AND verdict = outcome
    GROUP BY ALL
"""

_LOOKBACK_RANGES = "unnest(flatten([[[low, high] FOR high IN [60, 100, 180]] FOR low IN [1, 14, 20, 28]]))"

REMED_GAP_SWEEP = f"""
    WITH {search(variant=_LOOKBACK_RANGES, gaps="t.variant[1] AND t.variant[2]")}
    SELECT gaps[1] AS min_gap, gaps[2] AS max_gap, day AS visit_date,
           count(DISTINCT hn) AS paired_patients,
           count(DISTINCT hn) FILTER (is_repeat) AS repeat_patients
    FROM (SELECT day, {_LOOKBACK_RANGES} AS gaps FROM {build_calendar_sql(_WINDOW_START)})
    LEFT JOIN pairs ON vstdate = day AND variant = gaps
    GROUP BY ALL
"""

_UPPERCASE_CODE = (
    "translate(icd10, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)
_NORMALIZED_CODE = f"""
    CASE variant WHEN 'exact' THEN icd10
                 WHEN 'folded' THEN rtrim({_UPPERCASE_CODE}, ' ')
                 ELSE nullif(regexp_replace({_UPPERCASE_CODE}, '[^A-Z0-9]', '', 'g'), '') END
"""

REMED_CODE_CLEANUP = f"""
    WITH {search(variant="unnest(['exact', 'folded', 'cleaned'])", code=_NORMALIZED_CODE)}
    SELECT day AS visit_date,
           count(DISTINCT hn) FILTER (variant = 'exact') AS exact_count,
           count(DISTINCT hn) FILTER (variant = 'folded') AS folded_count,
           count(DISTINCT hn) FILTER (variant = 'cleaned') AS cleaned_count
    FROM {build_calendar_sql(_WINDOW_START)} LEFT JOIN pairs ON vstdate = day AND is_repeat
    GROUP BY day
"""

_VIEWS = f"""unnest(flatten([
    [{{'day': DATE '{_WINDOW_START}' + n::INTEGER, 'is_final': f}} FOR f IN [false, true]]
    FOR n IN range(15)
]))"""
_IN_VIEW = "variant.is_final OR loaded_at <= variant.day + INTERVAL 16 HOUR"

REMED_LATE_ROW_DRIFT = f"""
    WITH {search("vstdate = variant.day", variant=_VIEWS, visible=_IN_VIEW)},
    patients AS (
        SELECT hn, vstdate, bool_or(NOT variant.is_final) AS early,
               bool_or(variant.is_final) AS late
        FROM pairs WHERE is_repeat GROUP BY ALL
    )
    SELECT day AS visit_date, count(*) FILTER (early) AS first_count,
           count(*) FILTER (late) AS final_count, count(*) FILTER (late AND NOT early) AS gained,
           count(*) FILTER (early AND NOT late) AS lost
    FROM {build_calendar_sql(_WINDOW_START)} LEFT JOIN patients ON vstdate = day
    GROUP BY day
"""

_REPEAT_DAYS = "SELECT DISTINCT hn, vstdate, true AS found FROM pairs WHERE is_repeat"

REMED_COPY_IMPACT = f"""
    WITH reported AS (WITH {search()} {_REPEAT_DAYS}),
    corrected AS (WITH {search(lines="(SELECT DISTINCT * FROM opitemrece)")} {_REPEAT_DAYS})
    SELECT day AS visit_date, count(r.found) AS reported_count, count(c.found) AS corrected_count,
           count(hn) - count(r.found) AS gained, count(hn) - count(c.found) AS lost
    FROM reported r FULL JOIN corrected c USING (hn, vstdate)
    RIGHT JOIN {build_calendar_sql(_WINDOW_START)} ON vstdate = day
    GROUP BY day
"""

REFILLS_DUE = f"""
    WITH {search("vstdate <= DATE '2026-05-02'")},
    latest AS (
        SELECT DISTINCT ON (hn) hn, vn, vstdate FROM baskets WHERE vstdate <= DATE '2026-05-02'
        ORDER BY vstdate DESC, vn DESC NULLS LAST
    )
    SELECT hn, vn, vstdate, vstdate + (vstdate - prior_date)::INTEGER AS due_date, {_DRUGS}
    FROM pairs JOIN latest USING (hn, vn, vstdate)
    WHERE is_repeat AND due_date BETWEEN DATE '2026-05-03' AND DATE '2026-05-16'
"""

BASKET_CHANGES = f"""
    WITH {search(_HAS_DATE)},
    sides AS (
        SELECT hn, vn, vstdate, true AS is_tested, unnest(contents, recursive := true) FROM pairs
        UNION ALL
        SELECT hn, vn, vstdate, false, unnest(prior_contents, recursive := true) FROM pairs
    ),
    drugs AS (
        SELECT hn, vn, vstdate, icode, max(total) FILTER (is_tested) AS later,
               max(total) FILTER (NOT is_tested) AS earlier
        FROM sides GROUP BY ALL
    )
    SELECT date_trunc('month', vstdate)::DATE AS visit_month, icode,
           count(*) FILTER (earlier IS NULL) AS started, count(*) FILTER (later IS NULL) AS stopped,
           count(*) FILTER (later > earlier) AS raised,
           count(*) FILTER (later < earlier) AS lowered,
           count(*) FILTER (later = earlier) AS unchanged
    FROM drugs GROUP BY ALL
"""

TOP_REPEATED_REGIMENS = f"""
    WITH {search(_HAS_DATE)},
    regimens AS (
        SELECT date_trunc('month', vstdate)::DATE AS visit_month,
               array_to_string([d.icode FOR d IN contents], '|') AS regimen,
               count(DISTINCT hn) AS patients, count(*) AS repeats
        FROM pairs WHERE is_repeat GROUP BY 1, 2
    )
    SELECT visit_month,
           row_number() OVER (
               PARTITION BY visit_month ORDER BY patients DESC, repeats DESC, regimen
           )::INTEGER AS place,
           regimen, patients, repeats
    FROM regimens QUALIFY place <= 10
"""

REPEAT_CHAINS = f"""
    WITH RECURSIVE {search(_HAS_DATE)},
    walks AS (
        SELECT hn, vn, vstdate, prior_vn AS origin_vn, prior_date AS origin_date, 1 AS chain_length
        FROM pairs WHERE is_repeat
        UNION ALL
        SELECT w.hn, w.vn, w.vstdate, p.prior_vn, p.prior_date, chain_length + 1
        FROM walks w
        JOIN pairs p ON p.is_repeat AND p.hn = w.hn AND p.vn = origin_vn AND p.vstdate = origin_date
    )
    SELECT DISTINCT ON (hn, vn) *, (vstdate - origin_date)::INTEGER AS days_unchanged
    FROM walks ORDER BY chain_length DESC
"""

COMPARED_PAIRS = (
    f"WITH {search(_HAS_DATE)} SELECT hn, vn, vstdate, is_repeat FROM pairs"
)
