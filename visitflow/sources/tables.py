"""A common interface for reading the input tables from any supported source."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import files
from visitflow.periods import timestamp_literal
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.databases import Database
from visitflow.sources.schemas import SCHEMAS, conform_to_schema, get_schema_ddl
from visitflow.workspace import materialize

_LOOKUP_TABLES = ("ovstist", "drugitems", "hospital")


class Tables:
    """Lazily opened input tables, accessed by name. ``live`` marks a live database source."""

    def __init__(
        self, spark: SparkSession, read: Callable[[str], DataFrame], live: bool = False
    ) -> None:
        self.spark = spark
        self.live = live
        self._read = cache(read)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""

        def read(table: str) -> DataFrame:
            return overrides[table] if table in overrides else self[table]

        return Tables(self.spark, read, self.live)

    def loaded_by(self, cutoff: datetime) -> Tables:
        """Return the tables as of ``cutoff``, excluding rows that were loaded later."""
        is_loaded = F.col("loaded_at") <= timestamp_literal(cutoff)

        def read(table: str) -> DataFrame:
            return (
                self[table].filter(is_loaded)
                if "loaded_at" in SCHEMAS[table]
                else self[table]
            )

        return Tables(self.spark, read, self.live)

    def for_rereading(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for repeated scans if the source is a live database.

        This reduces database load and keeps the data consistent between scans.
        """
        return materialize(df) if self.live else df

    def home_facility(self) -> Column:
        """Return the owning facility's code: the minimum if there are several, or null if none."""
        return self["opdconfig"].coalesce(1).agg(F.min("hospitalcode")).scalar()

    def facility(self) -> Column:
        """Return ``hcode`` as ``hoscode``, falling back to the home facility if null or empty."""
        return F.coalesce(F.nullif("hcode", F.lit("")), self.home_facility()).alias(
            "hoscode"
        )

    def registry(self) -> DataFrame:
        """Return the facility registry, keyed by ``hoscode`` to match the reports."""
        return self["hospital"].withColumnRenamed("hospcode", "hoscode")


Source = str | os.PathLike | Database | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a database, a mapping of table names to DataFrames, or a directory.

    A directory holds each table either as ``<table>.parquet`` or as an extract named ``<table>``.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Database):
        return Tables(
            spark, lambda table: _read_from_database(spark, source, table), live=True
        )
    if isinstance(source, Mapping):
        return Tables(spark, lambda table: conform_to_schema(source[table], table))
    return Tables(
        spark, lambda table: _read_from_folder(spark, os.fspath(source), table)
    )


def _read_from_database(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    df = database.read_table(spark, table)
    # JDBC provides no size statistics, so materialize small lookup tables to avoid shuffling all
    # visits or line items in a join.
    return materialize(df, scoped=False) if table in _LOOKUP_TABLES else df


def _read_from_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    parquet_path = f"{folder}/{table}.parquet"
    extract = StoredTable(spark, f"{folder}/{table}")
    if not files.exists(spark, parquet_path) and extract.exists():
        return conform_to_schema(extract.read(), table)
    return spark.read.schema(get_schema_ddl(table)).parquet(parquet_path)
