"""Test helpers for building small input tables and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitflow import files
from visitflow.sources.schemas import SCHEMAS

HOME_FACILITY_CODE = "00042"
TODAY = date(2026, 5, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table, defaulting ids and load times. Other omitted columns are null."""
    columns = SCHEMAS[table]
    first_column = next(iter(columns))
    rows_with_defaults = [
        {
            first_column: row_number if first_column.endswith("_id") else None,
            "loaded_at": datetime(2025, 1, 1),
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for the home facility row."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault("opdconfig", [{"hospitalcode": HOME_FACILITY_CODE}])
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class PowerCut(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def power_cut(after_commits: int) -> Iterator[None]:
    """Allow ``after_commits`` table commits, then fail the next one after its data is written."""
    publish_text, commits = files.publish_text, []

    def publish_or_fail(*args) -> None:
        if len(commits) >= after_commits:
            raise PowerCut
        commits.append(args)
        publish_text(*args)

    with patch.object(files, "publish_text", publish_or_fail):
        yield
