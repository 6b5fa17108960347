"""Ingestion of raw billing lines into a cleaned table of drug lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.sinks.stored_table import StoredTable, partition_by_month
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, new_temp_path

_QUARANTINE_OUTCOMES = ("no_patient", "no_visit")


def land_item_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load billing lines and return a summary of all input rows by load date and outcome.

    Drug lines are appended to ``<target>/drug_lines``, partitioned by billing month. Lines missing
    a patient or visit go to ``<target>/quarantine``. Existing lines are skipped, so loads are
    idempotent, and late lines are appended to older partitions without rewriting them.
    """
    target = target or new_temp_path(spark, "item_lines")
    lines = materialize(_classify_lines(open_tables(spark, source)))
    outcome = F.col("outcome")
    StoredTable(
        spark, f"{target}/drug_lines", ["line_id"], partition_by_month("vstdate")
    ).insert_new(lines.filter(outcome == "drug").drop("outcome", "copies"))
    StoredTable(
        spark, f"{target}/quarantine", ["line_id"], partition_by_month("loaded_at")
    ).insert_new(lines.filter(outcome.isin(*_QUARANTINE_OUTCOMES)).drop("copies"))
    return _summarize_load_outcomes(lines)


def _classify_lines(tables: Tables) -> DataFrame:
    """Deduplicate lines, adding an ``outcome`` and the number of duplicates removed (``copies``)."""
    raw_lines = tables["opitemrece"]
    drugs = tables["drugitems"].select("icode", F.lit(True).alias("is_drug")).distinct()
    outcome = (
        F.when(F.col("hn").isNull(), "no_patient")
        .when(F.col("vn").isNull() | F.col("vstdate").isNull(), "no_visit")
        .when(F.col("is_drug"), "drug")
        .otherwise("not_drug")
    )
    return (
        raw_lines.groupBy(*raw_lines.columns)
        .agg((F.count("*") - 1).alias("copies"))
        .join(drugs, "icode", "left")
        .select(*raw_lines.columns, outcome.alias("outcome"), "copies")
    )


def _summarize_load_outcomes(lines: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, outcome, 1L, 'copy', copies) AS (outcome, times)"
    return (
        lines.selectExpr("to_date(loaded_at) AS load_date", "qty", unpivot_expr)
        .filter(F.col("times") > 0)
        .groupBy("load_date", "outcome")
        .agg(
            F.sum("times").alias("line_count"),
            F.sum(F.col("qty") * F.col("times"))
            .cast("decimal(28,4)")
            .alias("total_qty"),
        )
    )
