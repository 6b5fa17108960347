"""Consolidate database extracts from multiple facilities for cross-facility reporting.

Rows in a facility's own database carry no facility code, and patient and visit numbers collide
across facilities. The pool tags each row with the facility code from its extract.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow import files
from visitflow.operators.frames import create_literal_df, union_all
from visitflow.operators.joins import lookup_join
from visitflow.sinks.stored_table import StoredTable, partition_by_hash
from visitflow.sources.schemas import REPORT_COLUMNS, ROW_ID_COLUMNS, SCHEMAS
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, scratch_scope

POOLED_TABLES = tuple(ROW_ID_COLUMNS)
EXTRACTED_TABLES = (*POOLED_TABLES, "opdconfig")


def _get_column_types(table: str) -> dict[str, str]:
    return {name: SCHEMAS[table][name] for name in REPORT_COLUMNS[table]}


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each table from ``<folder>/<extract>/<table>.parquet``, adding an ``extract`` column.

    Each table is read in a single scan across all extracts. A missing table is treated as empty.
    """
    dfs = {}
    for table in EXTRACTED_TABLES:
        types, pattern = _get_column_types(table), f"*/{table}.parquet"
        if files.find_max_name(spark, folder, pattern):
            schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
            name = F.regexp_extract(
                "_metadata.file_path", rf".*/([^/]+)/{table}\.parquet", 1
            )
            df = spark.read.schema(schema).parquet(f"{folder}/{pattern}")
        else:
            name, df = F.lit(""), create_literal_df(
                spark, [[None] * len(types)], types
            ).limit(0)
        dfs[table] = df.withColumn("extract", name)
    return dfs


class FacilityPool:
    """The four clinical tables for all facilities, stored in ``folder`` and bucketed by facility.

    ``facilities`` tracks each facility's latest load, and ``set_aside`` records rejected extracts
    with the reason. A load rewrites every bucket that contains one of its facilities, so use more
    ``buckets`` for a larger pool.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32) -> None:
        self.spark = spark
        self.facilities = StoredTable(spark, f"{folder}/facilities", ["hcode"])
        self.set_aside = StoredTable(
            spark, f"{folder}/set_aside", ["load_no", "extract"]
        )
        self.stored = {
            table: StoredTable(
                spark,
                f"{folder}/{table}",
                ["hcode"],
                partition_by_hash("hcode", buckets),
            )
            for table in POOLED_TABLES
        }

    def load(self, extracts: Mapping[str, DataFrame], load_no: int) -> None:
        """Replace each facility's existing rows with its extract, even for empty tables.

        ``extracts`` is the output of :func:`read_extracts`. An extract is rejected if the facility
        code in its ``opdconfig`` is missing or duplicated within this load. Facilities with a newer
        load are skipped, so any load can safely be rerun or retried after a failure.
        """
        with scratch_scope(self.spark):
            checked = materialize(
                _validate_extracts(extracts).withColumn("load_no", F.lit(load_no))
            )
            self.set_aside.upsert(checked.filter(F.col("reason").isNotNull()))
            accepted = checked.filter(F.col("reason").isNull()).drop("reason")
            if self.facilities.exists():
                newer_loads = self.facilities.read().filter(F.col("load_no") > load_no)
                accepted = materialize(accepted.join(newer_loads, "hcode", "left_anti"))
            self.facilities.upsert(accepted)
            for table, target in self.stored.items():
                types = {
                    name: dtype
                    for name, dtype in _get_column_types(table).items()
                    if name != "hcode"
                }
                typed = extracts[table].select(
                    "extract", *(F.col(c).cast(types[c]) for c in types)
                )
                df = lookup_join(typed, accepted, ["extract"]).select(
                    "hcode", *types, "load_no"
                )
                target.upsert(df, remove=accepted.select("hcode"))

    def tables(self, lookup_source: Source) -> Tables:
        """Return the pool as a job source, reading all other tables from ``lookup_source``."""
        pooled_dfs = {
            table: stored_table.read() for table, stored_table in self.stored.items()
        }
        return open_tables(self.spark, lookup_source).replacing(**pooled_dfs)

    def contents(self) -> DataFrame:
        """Return the row count and load number for each table and facility."""
        df = union_all(
            stored_table.read().select(
                F.lit(table).alias("table_name"), "hcode", "load_no"
            )
            for table, stored_table in self.stored.items()
        )
        return df.groupBy("table_name", "hcode").agg(
            F.count("*").alias("row_count"), F.max("load_no").alias("load_no")
        )


def _validate_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return (extract, hcode, reason) per extract. The rejection reason is null if it is valid."""
    codes_df = extracts["opdconfig"].select(
        "extract", F.col("hospitalcode").cast("string")
    )
    reason = F.when(F.col("hcode").isNull(), "no_facility").when(
        F.count("*").over(Window.partitionBy("hcode")) > 1, "same_facility"
    )
    return (
        union_all(
            [codes_df, *(extracts[table].select("extract") for table in POOLED_TABLES)]
        )
        .distinct()
        .groupBy("extract")
        .agg(F.nullif(F.min("hospitalcode"), F.lit("")).alias("hcode"))
        .withColumn("reason", reason)
    )
