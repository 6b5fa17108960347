"""DuckDB reference queries that provide expected results for the visit-type job tests."""

HOME_FACILITY = "(SELECT min(hospitalcode) FROM opdconfig)"
FACILITY = f"CASE WHEN hcode <> '' THEN hcode ELSE {HOME_FACILITY} END"


def build_calendar_sql(first: str, last: str = "2026-05-02") -> str:
    """Build a date spine subquery with one ``day`` row per date from ``first`` through ``last``."""
    days = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({days})::DATE AS day)"


def build_daily_counts_sql(
    visits: str = "ovst", first: str = "2026-03-23", last: str = "2026-05-02"
) -> str:
    """Build a subquery of daily visit-type counts for ``visits``, with ``visit_date`` as a date."""
    return f"""(
        SELECT {FACILITY} AS hoscode, vstdate::DATE AS visit_date,
               count(*) FILTER (export_code = '2') AS visit_type_2,
               count(*) FILTER (export_code = '3') AS visit_type_3,
               count(*) FILTER (export_code = '5') AS visit_type_5
        FROM {visits} v LEFT JOIN ovstist USING (ovstist)
        WHERE vstdate::DATE BETWEEN DATE '{first}' AND DATE '{last}'
        GROUP BY 1, 2
    )"""


_SUMMED_COUNTS = """
    coalesce(sum(visit_type_2), 0)::BIGINT AS visit_type_2,
    coalesce(sum(visit_type_3), 0)::BIGINT AS visit_type_3,
    coalesce(sum(visit_type_5), 0)::BIGINT AS visit_type_5
"""

VISIT_TYPE_DAILY = f"SELECT * REPLACE (visit_date::VARCHAR AS visit_date) FROM {build_daily_counts_sql()}"

TYPED_VISITS = f"""
    SELECT visit_id, hoscode, coalesce(hcode, '') = '' AS from_config,
           coalesce(hoscode IN (SELECT hospcode FROM hospital), false) AS registered,
           vstdate::DATE AS visit_date, export_code
    FROM (SELECT *, {FACILITY} AS hoscode FROM ovst) LEFT JOIN ovstist USING (ovstist)
"""

VISIT_CODE_USAGE = f"""
    WITH used AS (
        SELECT {FACILITY} AS hoscode, ovstist, count(*) AS visits,
               min(vstdate)::DATE AS first_date, max(vstdate)::DATE AS last_date
        FROM ovst GROUP BY 1, 2
    )
    SELECT used.*, count(k.ovstist) AS lookup_rows,
           CASE WHEN count(k.ovstist) = 0 THEN 'unmapped'
                WHEN count(k.ovstist) > 1 THEN 'ambiguous'
                WHEN min(export_code) IN ('2', '3', '5') THEN 'counted'
                ELSE 'not_counted' END AS finding
    FROM used LEFT JOIN ovstist k ON k.ovstist = used.ovstist
    GROUP BY ALL
"""

VISIT_TYPE_AREA_ROLLUP = f"""
    WITH levelled AS (
        SELECT *, date_trunc('month', visit_date)::DATE AS visit_month,
               unnest(['facility', 'district', 'province', 'total']) AS area_level
        FROM {build_daily_counts_sql()} LEFT JOIN hospital ON hospcode = hoscode
    )
    SELECT visit_month, area_level,
           CASE WHEN area_level <> 'total' THEN l.province END AS province,
           CASE WHEN area_level IN ('facility', 'district') THEN l.district END AS district,
           CASE WHEN area_level = 'facility' THEN l.hoscode END AS hoscode,
           count(DISTINCT l.hoscode) AS facilities, {_SUMMED_COUNTS}
    FROM levelled l GROUP BY 1, 2, 3, 4, 5
"""

TELEMEDICINE_TREND = f"""
    WITH sums AS (
        SELECT hoscode, day,
               sum(if(day - visit_date BETWEEN 0 AND 6, visit_type_5, 0))::BIGINT AS remote,
               sum(if(day - visit_date BETWEEN 0 AND 6,
                      visit_type_2 + visit_type_3 + visit_type_5, 0))::BIGINT AS counted,
               sum(if(visit_date <= day, visit_type_5, 0))::BIGINT AS so_far
        FROM {build_daily_counts_sql()}, {build_calendar_sql("2026-03-23")}
        GROUP BY ALL
    )
    SELECT s.hoscode, s.day AS visit_date, s.remote AS telemedicine_7d, s.counted AS counted_7d,
           s.remote / nullif(s.counted, 0) AS share_7d,
           w.remote / nullif(w.counted, 0) AS share_week_before, s.so_far AS telemedicine_to_date
    FROM sums s LEFT JOIN sums w ON w.hoscode IS NOT DISTINCT FROM s.hoscode AND w.day = s.day - 7
"""

TELEMEDICINE_RANKING = f"""
    WITH totals AS (
        SELECT hospcode, hosptype, coalesce(sum(visit_type_5), 0)::BIGINT AS telemedicine,
               coalesce(sum(visit_type_2 + visit_type_3 + visit_type_5), 0)::BIGINT AS counted
        FROM hospital LEFT JOIN {build_daily_counts_sql()} ON hoscode = hospcode
        GROUP BY ALL
    )
    SELECT t.hospcode AS hoscode, t.hosptype, t.telemedicine, t.counted,
           t.telemedicine / nullif(t.counted, 0) AS telemedicine_share,
           CASE WHEN t.counted > 0
                THEN 1 + count(*) FILTER (p.telemedicine * t.counted > t.telemedicine * p.counted)
           END::INTEGER AS place,
           sum(p.telemedicine) / nullif(sum(p.counted), 0) AS peer_share
    FROM totals t JOIN totals p ON p.hosptype IS NOT DISTINCT FROM t.hosptype
    GROUP BY 1, 2, 3, 4
"""

FACILITY_NETWORK_TOTALS = f"""
    WITH RECURSIVE walks AS (
        SELECT hospcode AS member, hospcode, parent_hospcode, [hospcode] AS path FROM hospital
        UNION ALL
        SELECT member, h.hospcode, h.parent_hospcode, list_append(path, h.hospcode)
        FROM walks w JOIN hospital h ON h.hospcode = w.parent_hospcode
        WHERE NOT list_contains(path, h.hospcode)
    )
    SELECT hospcode AS hoscode, count(DISTINCT member) AS members,
           max(len(path) - 1)::INTEGER AS depth, {_SUMMED_COUNTS}
    FROM walks LEFT JOIN {build_daily_counts_sql()} d ON d.hoscode = member
    GROUP BY hospcode
"""
