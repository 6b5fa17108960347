"""Run federated reports by pushing queries down to each facility's database.

For facilities whose patient-level data must stay on site: only daily aggregates are transferred.
The SQL is standard apart from the regex operator. Each server compares diagnosis codes using its
own collation, so padded or lowercase codes may match in the database but not in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from visitflow.delivery.publishing import DeliveryResult, publish
from visitflow.delivery.records import (
    ValidatedRecords,
    InvalidRecords,
    validate_records,
    normalize,
)
from visitflow.functions.diagnoses import CHRONIC_PATTERN
from visitflow.operators.frames import union_all
from visitflow.periods import REPORTING_START, DEFAULT_LOOKBACK, Period
from visitflow.reports import (
    COUNTED_CODES,
    REPEAT_COUNT,
    REPORT_KEY,
    VISIT_TYPE,
    Report,
)
from visitflow.sinks.endpoints import DEFAULT_TIMEOUT, Endpoint
from visitflow.sources.databases import Database
from visitflow.sources.scripts import plan_script
from visitflow.workspace import materialize

_HOME_FACILITY_SQL = "(SELECT MIN(hospitalcode) FROM opdconfig)"
# In MySQL, $ would also match before a trailing newline.
_COHORT_PREDICATES = {
    "mysql": f"REGEXP '(?s)^({CHRONIC_PATTERN})(?!.)'",
    "postgresql": f"~ '^({CHRONIC_PATTERN})$'",
}


def run_federated_report(
    spark: SparkSession,
    databases: Sequence[Database],
    report: Report,
    today: date,
    statements: Sequence[str] = (),
) -> ValidatedRecords:
    """Run the report on all databases in parallel and validate the combined results.

    If ``statements`` are given in the servers' SQL dialect, the last one that returns a result set
    provides the report; see :func:`plan_script`. Raises ``InvalidRecords`` if multiple databases
    report the same facility and date, because the receiver would keep only one of the rows.
    """
    if not databases:
        raise ValueError("there is no database to ask")
    scripts = [
        plan_script(statements or [build_report_sql(report, database.dialect, today)])
        for database in databases
    ]
    results = (
        database.read_query(spark, script.query, script.setup).withColumn(
            "_site", F.lit(site_id)
        )
        for site_id, (database, script) in enumerate(zip(databases, scripts))
    )
    combined = materialize(union_all(results))
    for database, script in zip(databases, scripts):
        if script.closing:
            database.execute(spark, script.closing)

    by_key = (
        normalize(combined, report, "_site")
        .filter("problem IS NULL")
        .groupBy(*REPORT_KEY)
    )
    conflict = (
        by_key.agg((F.min("_site") < F.max("_site")).alias("shared"))
        .filter("shared")
        .first()
    )
    if conflict:
        raise InvalidRecords(
            f"several databases report {conflict.hoscode} on {conflict.visit_date}"
        )
    return validate_records(combined, report)


def sync_from_databases(
    spark: SparkSession,
    databases: Sequence[Database],
    report: Report,
    today: date,
    destination: Endpoint | str | None,
    timeout: float = DEFAULT_TIMEOUT,
    dry_run: bool = False,
) -> DeliveryResult:
    """Run a report on the facilities' databases and deliver the results."""
    return publish(
        run_federated_report(spark, databases, report, today),
        destination,
        timeout,
        dry_run,
    )


def build_report_sql(report: Report, dialect: str, today: date) -> str:
    """Build the report query for the given SQL dialect."""
    if report.name == VISIT_TYPE.name:
        return _visit_type_sql(Period(REPORTING_START, today))
    if dialect not in _COHORT_PREDICATES:
        raise ValueError(
            f"the {report.name} report cannot be computed in the {dialect} dialect"
        )
    return _remed_sql(Period.trailing(today), _COHORT_PREDICATES[dialect])


def _exact_equals_sql(left: str, right: str) -> str:
    """Build a string equality predicate that treats trailing spaces as significant on any server."""
    return f"{left} = {right} AND LENGTH({left}) = LENGTH({right})"


def _visit_type_sql(period: Period) -> str:
    count_exprs = ", ".join(
        f"COUNT(CASE WHEN {_exact_equals_sql('export_code', repr(code))} THEN 1 END) AS visit_type_{code}"
        for code in COUNTED_CODES
    )
    return f"""
        SELECT visits.hoscode, visits.visit_date, {count_exprs}
        FROM (
            SELECT CASE WHEN LENGTH(hcode) > 0 THEN hcode ELSE {_HOME_FACILITY_SQL} END AS hoscode,
                   CAST(vstdate AS DATE) AS visit_date, ovstist
            FROM ovst
            WHERE vstdate >= '{period.first} 00:00:00'
              AND vstdate < '{period.last + timedelta(1)} 00:00:00'
        ) visits
        LEFT JOIN ovstist kinds ON {_exact_equals_sql("kinds.ovstist", "visits.ovstist")}
        GROUP BY visits.hoscode, LENGTH(visits.hoscode), visits.visit_date
    """


def _remed_sql(period: Period, cohort_predicate: str) -> str:
    """Build the repeat-medication report query.

    Two visits match if every drug total and diagnosis code appears in both. Comparing item by item
    avoids concatenating a long signature that the server could truncate.
    """
    lookback = DEFAULT_LOOKBACK
    calendar_sql = " UNION ALL ".join(
        f"SELECT DATE '{period.first + timedelta(offset)}' AS visit_date"
        for offset in range(period.length)
    )
    return f"""
        WITH totals AS (
            SELECT hn, vn, vstdate, icode, SUM(qty) AS total
            FROM opitemrece
            WHERE hn IS NOT NULL AND icode IN (SELECT icode FROM drugitems)
              AND vstdate >= DATE '{period.extended_back(lookback.max_gap).first}'
              AND vstdate <= DATE '{period.last}'
            GROUP BY hn, vn, vstdate, icode
        ),
        patient_days AS (SELECT hn, vstdate, MAX(vn) AS vn FROM totals GROUP BY hn, vstdate),
        pairs AS (
            SELECT t.hn, t.vn, MAX(t.vstdate) AS vstdate, MAX(d.vstdate) AS prior_date
            FROM totals t
            JOIN patient_days d ON d.hn = t.hn
             AND d.vstdate >= t.vstdate - INTERVAL '{lookback.max_gap}' DAY
             AND d.vstdate <= t.vstdate - INTERVAL '{lookback.min_gap}' DAY
            WHERE t.vstdate >= DATE '{period.first}'
              AND t.vn IN (SELECT vn FROM ovstdiag WHERE icd10 {cohort_predicate})
              AND NOT EXISTS (SELECT * FROM doctor_operation o WHERE o.vn = t.vn)
            GROUP BY t.hn, t.vn
        ),
        sides AS (
            SELECT hn, vn, vstdate, 1 AS side, vn AS side_vn, vstdate AS side_date FROM pairs
            UNION ALL
            SELECT p.hn, p.vn, p.vstdate, 2, d.vn, d.vstdate
            FROM pairs p JOIN patient_days d ON d.hn = p.hn AND d.vstdate = p.prior_date
        ),
        items AS (
            SELECT s.hn, s.vn, s.vstdate, 1 AS is_drug, COUNT(*) AS on_sides
            FROM sides s
            JOIN totals t ON t.hn = s.hn AND t.vn = s.side_vn AND t.vstdate = s.side_date
            WHERE t.total IS NOT NULL
            GROUP BY s.hn, s.vn, s.vstdate, t.icode, t.total
            UNION ALL
            SELECT s.hn, s.vn, s.vstdate, 0, COUNT(DISTINCT s.side)
            FROM sides s JOIN ovstdiag g ON g.vn = s.side_vn
            WHERE g.icd10 IS NOT NULL
            GROUP BY s.hn, s.vn, s.vstdate, g.icd10
        ),
        repeats AS (
            SELECT DISTINCT hn, vstdate
            FROM items
            GROUP BY hn, vn, vstdate
            HAVING MIN(on_sides) = 2 AND MAX(is_drug) = 1
        )
        SELECT {_HOME_FACILITY_SQL} AS hoscode, calendar.visit_date, COUNT(hn) AS {REPEAT_COUNT}
        FROM ({calendar_sql}) calendar LEFT JOIN repeats ON vstdate = calendar.visit_date
        GROUP BY calendar.visit_date
    """
