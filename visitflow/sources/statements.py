"""Run user-supplied Spark SQL against the input tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from visitflow.sources.schemas import SCHEMAS
from visitflow.sources.tables import Tables
from visitflow.workspace import checkpoint

_LEADING_COMMENTS = re.compile(r"(?:\s|--[^\n]*|/\*.*?\*/)*", re.DOTALL)
_QUERY_PATTERN = re.compile(r"[(\s]*(select|with|values|table)\b", re.IGNORECASE)
_WRITE_PATTERN = re.compile(
    r"\b(into|insert\s+overwrite|delete\s+from|update\s+\S+\s+set)\b", re.I
)
_QUOTED_OR_COMMENT = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.DOTALL
)


def bare(statement: str) -> str:
    """Strip leading comments and the trailing semicolon from a statement."""
    return (
        statement[_LEADING_COMMENTS.match(statement).end() :].rstrip().removesuffix(";")
    )


def is_query(statement: str) -> bool:
    """Return whether a statement is a read-only query, based on its keywords."""
    keywords = _QUOTED_OR_COMMENT.sub(" ", statement)
    return bool(_QUERY_PATTERN.match(keywords)) and not _WRITE_PATTERN.search(keywords)


def run_statements(tables: Tables, statements: Sequence[str]) -> DataFrame:
    """Run the statements in order and return the last result set, or an empty DataFrame if none.

    The result is checkpointed eagerly, so later statements may drop or modify its inputs.
    Earlier queries are analyzed but not executed, and the output of ``SET`` is ignored.
    """
    if isinstance(statements, str):
        statements = [statements]
    statements = [statement for statement in statements if statement.strip()]
    if not statements:
        raise ValueError("there is no statement to run")

    tokens = set(re.findall(r"\w+", " ".join(statements).lower()))
    session = _create_isolated_session(tables, SCHEMAS.keys() & tokens)
    last_result = session.range(0).select()
    for position, statement in enumerate(statements, 1):
        result = session.sql(statement)
        is_set_command = re.match(r"(?i)set\b", bare(statement))
        if (
            result.columns
            and not is_set_command
            and not any(map(is_query, statements[position:]))
        ):
            last_result = checkpoint(result)
    return last_result


def _create_isolated_session(tables: Tables, names: Iterable[str]) -> SparkSession:
    """Create a session with isolated views and config, and register the named tables as views."""
    spark = tables.spark
    session = tables.spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    for name in names:
        view_name = f"{name}_{uuid.uuid4().hex}"
        tables[name].createGlobalTempView(view_name)
        session.table(f"{global_temp_db}.{view_name}").createTempView(name)
        spark.catalog.dropGlobalTempView(view_name)
    return session
