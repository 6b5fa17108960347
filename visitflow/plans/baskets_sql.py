"""DuckDB reference queries that the tests use to validate the basket jobs."""

IS_HYPERTENSION = "regexp_full_match(icd10, 'I1[0-5][0-9]{0,2}')"
IS_DIABETES = "regexp_full_match(icd10, 'E1[0-4][0-9]{0,2}')"
IS_CHRONIC = f"({IS_HYPERTENSION} OR {IS_DIABETES})"
IS_DRUG_LINE = "hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)"

BASKETS = f"(SELECT DISTINCT hn, vn, vstdate FROM opitemrece WHERE {IS_DRUG_LINE})"

DRUG_BASKETS = f"""
    SELECT hn, vn, vstdate, count(total)::INTEGER AS drug_count,
           string_agg(format('{{}}:{{}}', icode, total::VARCHAR), '|' ORDER BY icode) AS signature
    FROM (
        SELECT hn, vn, vstdate, icode, sum(qty) AS total
        FROM opitemrece WHERE {IS_DRUG_LINE} GROUP BY ALL
    )
    GROUP BY ALL
"""

DIAGNOSIS_SETS = f"""
    SELECT vn, count(icd10)::INTEGER AS code_count,
           string_agg(icd10, ', ' ORDER BY icd10) AS signature,
           count(*) FILTER ({IS_HYPERTENSION}) > 0 AS hypertension,
           count(*) FILTER ({IS_DIABETES}) > 0 AS diabetes
    FROM (SELECT DISTINCT vn, icd10 FROM ovstdiag)
    GROUP BY vn
"""

PRIOR_VISITS = f"""
    SELECT DISTINCT ON (b.hn, b.vn, b.vstdate)
           b.*, e.vn AS prior_vn, e.vstdate AS prior_date,
           (b.vstdate - e.vstdate)::INTEGER AS gap_days
    FROM {BASKETS} b
    LEFT JOIN {BASKETS} e ON e.hn = b.hn AND e.vstdate BETWEEN b.vstdate - 100 AND b.vstdate - 20
    WHERE b.vstdate IS NOT NULL
    ORDER BY e.vstdate DESC, e.vn DESC NULLS LAST
"""

LOOKBACK_CANDIDATES = f"""
    SELECT b.*,
           count(*) FILTER (b.vstdate - e.vstdate >= 20) AS candidates,
           count(*) FILTER (b.vstdate - e.vstdate < 20) AS too_recent,
           min(e.vstdate) FILTER (b.vstdate - e.vstdate >= 20) AS first_candidate_date,
           max(e.vstdate) FILTER (b.vstdate - e.vstdate >= 20) AS last_candidate_date
    FROM {BASKETS} b
    LEFT JOIN {BASKETS} e ON e.hn = b.hn AND e.vstdate BETWEEN b.vstdate - 100 AND b.vstdate - 1
    WHERE b.vstdate IS NOT NULL
    GROUP BY ALL
"""

FREQUENT_DRUG_SETS = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY hn, vn, vstdate) AS basket, icode
        FROM opitemrece
        WHERE {IS_DRUG_LINE} AND vn IN (SELECT vn FROM ovstdiag WHERE {IS_CHRONIC})
    ),
    occurrences AS (
        SELECT DISTINCT basket, []::VARCHAR[] AS drugs, max(basket) OVER () AS total FROM items
        UNION ALL
        SELECT basket, list_append(drugs, icode), total
        FROM occurrences JOIN items USING (basket)
        WHERE len(drugs) = 0 OR icode > drugs[-1]
        QUALIFY count(*) OVER (PARTITION BY drugs, icode) >= greatest(total / 200, 5)
    )
    SELECT array_to_string(drugs, '|') AS drug_set, len(drugs)::INTEGER AS set_size,
           count(*) AS baskets, count(*) / max(total) AS support
    FROM occurrences WHERE len(drugs) > 0 GROUP BY drugs
"""

REFILL_GAP_QUANTILES = f"""
    WITH refills AS (
        SELECT icode,
               (vstdate - lag(vstdate) OVER (PARTITION BY hn, icode ORDER BY vstdate))::INT AS gap
        FROM (SELECT DISTINCT hn, icode, vstdate FROM opitemrece WHERE {IS_DRUG_LINE})
        WHERE vstdate IS NOT NULL
    )
    SELECT icode, count(*) AS gaps, count(*) FILTER (gap BETWEEN 20 AND 100) AS gaps_in_range,
           list(gap ORDER BY gap)[(count(*) * 10 + 99) // 100] AS p10,
           list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS p50,
           list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90
    FROM refills WHERE gap IS NOT NULL GROUP BY icode
"""
