"""Fixtures for an empty corpus and for checking query results against reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import as_tuples, assert_same_rows
from visitflow.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def no_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(corpus_dir / f"{table}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def assert_states():
    def assert_matches_sql(sql: str, result_df, corpus_dir: str) -> None:
        with duckdb.connect() as connection:
            for path in Path(corpus_dir).glob("*.parquet"):
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
                )
            expected = pa.table(connection.sql(sql))
        actual = result_df.toArrow()
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(actual, as_tuples(expected))

    return assert_matches_sql
