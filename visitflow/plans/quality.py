"""Checks for invalid and late-arriving clinical data that silently distorts the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import VALID_CODE_PATTERN
from visitflow.functions.text import is_missing, is_full_match
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.periods import RESTATED_DAYS
from visitflow.sources.schemas import ROW_ID_COLUMNS
from visitflow.sources.tables import Source, Tables, open_tables

_DATED_TABLES = ("ovst", "opitemrece")
_UNDATED_TABLES = ("ovstdiag", "doctor_operation")
_DETAIL_TABLES = ("opitemrece", *_UNDATED_TABLES)


def late_arrival_profile(
    spark: SparkSession, source: Source, restated_days: int = RESTATED_DAYS
) -> DataFrame:
    """Profile the lag in days from visit date to load date, per table and facility.

    A row is ``restated`` if a later run still picks it up and ``too_late`` if it arrives after the
    restatement window. Diagnoses and procedures use the earliest date for their visit number.
    """
    tables = open_tables(spark, source)
    visit_day = F.to_date("vstdate").alias("visit_day")

    def select_arrivals(
        table_names: tuple[str, ...], visit_col: Column | str
    ) -> DataFrame:
        load_day = F.to_date("loaded_at").alias("load_day")
        return union_all(
            tables[name].select(
                F.lit(name).alias("table_name"), "hcode", load_day, visit_col
            )
            for name in table_names
        )

    visits = tables["ovst"].select("vn", visit_day).dropna()
    first_dates = visits.groupBy("vn").agg(F.min("visit_day").alias("visit_day"))
    with_dates = lookup_join(
        select_arrivals(_UNDATED_TABLES, "vn"), first_dates, ["vn"], "left"
    )

    lag = F.datediff("load_day", "visit_day")
    lag_class = (
        F.when(lag.isNull(), "undated")
        .when(lag < 0, "future")
        .when(lag == 0, "same_day")
        .when(lag < restated_days, "restated")
        .otherwise("too_late")
    )
    return (
        union_all([select_arrivals(_DATED_TABLES, visit_day), with_dates])
        .select(
            "table_name",
            tables.facility(),
            lag_class.alias("lag_class"),
            lag.alias("lag"),
        )
        .groupBy("table_name", "hoscode", "lag_class")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("lag").alias("mean_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def source_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows failing each check in each clinical table. A row can fail multiple checks."""
    tables = open_tables(spark, source)
    summaries = union_all(
        [
            *(_count_row_violations(tables, name) for name in ROW_ID_COLUMNS),
            _count_visit_violations(tables),
        ]
    )
    return (
        summaries.groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.collect_list("flaws").alias("flaws"),
        )
        .select("table_name", "row_count", F.inline(F.flatten("flaws")))
        .select("table_name", "check_name", "row_count", "flawed_rows")
    )


def _build_row_checks(table_name: str) -> dict[str, Column]:
    """Return the table's row-level failure conditions, keyed by check name."""
    checks = {
        "missing_vn": is_missing(F.col("vn")),
        "unregistered_hcode": ~is_missing(F.col("hcode")) & F.col("hospcode").isNull(),
    }
    if table_name in _DATED_TABLES:
        checks["missing_hn"] = is_missing(F.col("hn"))
        checks["bad_date"] = _is_violated(
            F.to_date("vstdate") <= F.to_date("loaded_at")
        )
    if table_name == "opitemrece":
        checks["bad_qty"] = _is_violated(F.col("qty") > 0)
    if table_name == "ovstdiag":
        checks["bad_icd10"] = _is_violated(
            is_full_match(F.col("icd10"), VALID_CODE_PATTERN)
        )
    return checks


def _count_row_violations(tables: Tables, table_name: str) -> DataFrame:
    """Count the table's total rows, duplicate rows and violations of each row-level check."""
    checks = _build_row_checks(table_name)
    registry = tables["hospital"].select("hospcode")
    joined = tables[table_name].join(
        registry, F.col("hcode") == F.col("hospcode"), "left"
    )
    violations = {name: F.count_if(failed) for name, failed in checks.items()}
    # Count duplicates separately so that only the row ID column is shuffled.
    duplicate_counts = tables[table_name].agg(
        _build_violation_array(
            {
                "repeated_row": F.count("*")
                - F.count_distinct(ROW_ID_COLUMNS[table_name])
            }
        )
    )
    check_counts = joined.agg(
        F.count("*").alias("row_count"), _build_violation_array(violations)
    )
    return union_all([check_counts, duplicate_counts]).withColumn(
        "table_name", F.lit(table_name)
    )


def _count_visit_violations(tables: Tables) -> DataFrame:
    """Count violations that span the rows of a visit number, returning one row per detail table."""
    all_rows = union_all(
        tables[name].select(
            "vn", F.lit(1).alias(name), *(["vstdate"] if name == "opitemrece" else [])
        )
        for name in ROW_ID_COLUMNS
    )
    visits = (
        all_rows.dropna(subset="vn")
        .groupBy("vn")
        .agg(
            *(F.count(name).alias(name) for name in ROW_ID_COLUMNS),
            (F.min("vstdate") < F.max("vstdate")).alias("several_dates"),
        )
    )

    def count_rows(condition: Column, table_name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(table_name))))

    counts = {
        name: {"orphan_vn": count_rows(F.col("ovst") == 0, name)}
        for name in _DETAIL_TABLES
    }
    counts["opitemrece"]["vn_on_several_dates"] = count_rows(
        F.col("several_dates"), "opitemrece"
    )
    summaries = (
        F.struct(F.lit(name).alias("table_name"), _build_violation_array(table_counts))
        for name, table_counts in counts.items()
    )
    return visits.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _build_violation_array(counts: dict[str, Column]) -> Column:
    entries = (
        F.struct(F.lit(name).alias("check_name"), count.alias("flawed_rows"))
        for name, count in counts.items()
    )
    return F.array(*entries).alias("flaws")


def _is_violated(constraint: Column) -> Column:
    """Return whether the constraint evaluates to false or null."""
    return ~constraint.eqNullSafe(True)
