"""Visit-level tables: each visit's current state and a summary of its detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import CHRONIC_PATTERN
from visitflow.functions.text import is_full_match
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import last_row_by, get_latest_per_key
from visitflow.periods import Period
from visitflow.session import changed_settings, get_settings_for_row_count
from visitflow.sinks.stored_table import StoredTable, partition_by_month
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import new_temp_path

EDIT_ORDER = ("edited_at", "edit_id")
EDITABLE_COLUMNS = ("hcode", "vstdate", "ovstist")

_SUMMARY_SOURCE_TABLES = ("ovst", "opitemrece", "ovstdiag", "doctor_operation")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each visit, by edit time rather than arrival time."""
    projected_edits = edits.select(
        "visit_id", *EDIT_ORDER, "edit_kind", *EDITABLE_COLUMNS
    )
    return get_latest_per_key(projected_edits, ["visit_id"], EDIT_ORDER)


def apply_edits(visits: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply each visit's latest edit, adding the edit's remaining columns to the result.

    A ``delete`` removes the visit; any other edit overwrites all editable columns, even with null.
    """
    renamed_edits = latest_edits.withColumnsRenamed(
        {name: f"new_{name}" for name in EDITABLE_COLUMNS}
    )
    is_edited = F.col("edit_id").isNotNull()
    updated_columns = {
        name: F.when(is_edited, F.col(f"new_{name}")).otherwise(F.col(name))
        for name in EDITABLE_COLUMNS
    }
    return (
        lookup_join(visits, renamed_edits, ["visit_id"], "left")
        .filter(~F.col("edit_kind").eqNullSafe("delete"))
        .withColumns(updated_columns)
        .drop(*(f"new_{name}" for name in EDITABLE_COLUMNS))
    )


def get_edited_visits(tables: Tables, period: Period) -> DataFrame:
    """Return the editable columns of visits that fall within the period after applying edits.

    Unedited visits require scanning only the period. An edit can move a visit in from any date, but
    it supplies all the values, so only the IDs of those visits are read.
    """
    latest_edits = get_latest_edits(tables["ovst_edits"])
    period_visits = tables["ovst"].filter(period.contains("vstdate"))
    unedited_visits = lookup_join(
        period_visits, latest_edits.select("visit_id"), ["visit_id"], "left_anti"
    )

    is_update_in_period = period.contains("vstdate") & ~F.col("edit_kind").eqNullSafe(
        "delete"
    )
    period_updates = tables["ovst_edits"].filter(is_update_in_period)
    min_id, max_id = period_updates.agg(F.min("visit_id"), F.max("visit_id")).first()
    visit_ids = (
        tables["ovst"]
        .select("visit_id")
        .filter(F.col("visit_id").between(min_id, max_id))
    )
    edited_visits = lookup_join(
        visit_ids, latest_edits.filter(is_update_in_period), ["visit_id"]
    )
    return union_all(
        df.select(*EDITABLE_COLUMNS) for df in (unedited_visits, edited_visits)
    )


def apply_visit_edits(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each visit's state after all corrections and cancellations to ``<target>/visits``.

    Edits with no matching visit are quarantined in ``<target>/unknown_edits``.
    """
    tables = open_tables(spark, source)
    target = target or new_temp_path(spark, "current_visits")
    visits = tables["ovst"].select("visit_id", "hn", "vn", *EDITABLE_COLUMNS).distinct()
    edits = tables["ovst_edits"].distinct()
    latest_edits = (
        edits.groupBy("visit_id")
        .agg(
            last_row_by(EDIT_ORDER, ["edit_kind", *EDITABLE_COLUMNS]).alias("last"),
            F.count("*").alias("edits"),
        )
        .select("visit_id", "last.*", "edits")
    )
    visits_table = StoredTable(
        spark, f"{target}/visits", partitioning=partition_by_month("vstdate")
    )
    visits_table.replace(
        apply_edits(visits, latest_edits).select(
            *visits.columns, "edit_id", F.zeroifnull("edits").alias("edit_count")
        )
    )
    visit_ids = tables["ovst"].select("visit_id").distinct()
    unmatched_edits = lookup_join(edits, visit_ids, ["visit_id"], "left_anti")
    StoredTable(spark, f"{target}/unknown_edits").replace(unmatched_edits)
    return visits_table.read()


def visit_summary_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a per-visit summary of drugs, charges, diagnoses and procedures, partitioned by month.

    Detail rows are deduplicated and joined to every visit that shares their visit number. The task
    count scales with the largest table to keep per-task memory bounded.
    """
    tables = open_tables(spark, source)
    visit_date = F.to_date("vstdate").alias("visit_date")
    visits = (
        tables["ovst"]
        .select("visit_id", tables.facility(), visit_date, "vn")
        .distinct()
    )
    summary = (
        lookup_join(visits, _aggregate_visit_details(tables), ["vn"], "left")
        .drop("vn")
        .fillna(0, ["drug_count", "billed_amount", "diagnosis_count"])
        .fillna(False)
    )
    path = target or new_temp_path(spark, "visit_summary")
    table = StoredTable(spark, path, partitioning=partition_by_month("visit_date"))
    max_row_count = max(tables[name].count() for name in _SUMMARY_SOURCE_TABLES)
    with changed_settings(spark, get_settings_for_row_count(spark, max_row_count)):
        table.replace(summary)
    return table.read()


def _aggregate_visit_details(tables: Tables) -> DataFrame:
    """Compute metrics per visit number from all three detail tables in one shared aggregation."""
    drugs = tables["drugitems"].select("icode", F.lit(True).alias("is_drug")).distinct()
    items = (
        tables["opitemrece"]
        .select("line_id", "vn", "icode", "qty", "unitprice")
        .distinct()
        .groupBy("vn", "icode")
        .agg(F.sum(F.col("qty") * F.col("unitprice")).alias("amount"))
        .join(drugs, "icode", "left")
    )
    diagnoses = tables["ovstdiag"].select("vn", "icd10").distinct()
    procedures = tables["doctor_operation"].select("vn", F.lit(True).alias("operated"))
    return (
        union_all([items, diagnoses, procedures])
        .filter(F.col("vn").isNotNull())
        .groupBy("vn")
        .agg(
            F.count("is_drug").alias("drug_count"),
            F.sum("amount").alias("billed_amount"),
            F.count("icd10").alias("diagnosis_count"),
            F.bool_or(is_full_match(F.col("icd10"), CHRONIC_PATTERN)).alias(
                "in_cohort"
            ),
            F.bool_or("operated").alias("has_procedure"),
        )
    )
