"""Compare Spark and DuckDB results by column names, types and values, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from visitflow.sources.schemas import SCHEMAS


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples in order, rounding floats to ignore summation-order differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: list[tuple], message_prefix: str = ""
) -> None:
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{message_prefix}{len(unexpected)} unexpected rows, such as {str(unexpected[:3])[:900]}; "
            f"{len(missing)} missing rows, such as {str(missing[:3])[:900]}"
        )


def assert_matches_sql(
    result: DataFrame | pa.Table, input_dir: str | Path, sql: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, sql)
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual, as_tuples(expected), f"in {input_dir}: ")
