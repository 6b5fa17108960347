"""Rewrite a user-supplied SQL script as a single query that Spark can run over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from visitflow.sources.statements import bare, is_query

_CREATE_PATTERN = re.compile(
    r"create\s+(?:or\s+replace\s+)?(?P<temporary>temp(?:orary)?\s+)?(?:table|view)\s+"
    r"(?:if\s+not\s+exists\s+)?(?P<name>[^\s(]+)\s*(?:as\b)?(?P<definition>.*)",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(frozen=True)
class Script:
    """A ``query``, with ``setup`` to run first on its connection and ``closing`` to run after."""

    setup: tuple[str, ...]
    query: str
    closing: tuple[str, ...]


def plan_script(statements: Sequence[str]) -> Script:
    """Split a script into setup statements, its last query and closing statements.

    Spark resolves a query's schema on a connection that has not run the setup. Temporary tables
    and views defined by a query are therefore inlined as CTEs and need not be dropped. A script is
    rejected if it populates such a table in multiple steps, or if its query reads any other table
    that the script creates.
    """
    statements = [sql for sql in map(bare, statements) if sql]
    query_idx = max(
        (idx for idx, sql in enumerate(statements) if is_query(sql)), default=None
    )
    if query_idx is None:
        raise ValueError("no statement yields a result set")
    query = statements[query_idx]
    setup = []
    closing = []
    ctes = {}
    created_tables = []
    for idx, sql in enumerate(statements):
        create_match = _CREATE_PATTERN.match(sql) if idx < query_idx else None
        if (
            create_match
            and create_match["temporary"]
            and is_query(create_match["definition"])
        ):
            if create_match["name"] in ctes:
                raise _unresolved_table_error(create_match["name"])
            ctes[create_match["name"]] = create_match["definition"]
        elif name := _find_first_referenced(ctes, sql):
            if not (is_query(sql) or re.match(r"(?i)drop\b", sql)):
                raise _unresolved_table_error(name)
        elif idx != query_idx:
            created_tables += [create_match["name"]] if create_match else []
            (setup if idx < query_idx else closing).append(sql)
    if ctes:
        clauses = ", ".join(
            f"{name} AS ({definition}\n)" for name, definition in ctes.items()
        )
        query = f"WITH {clauses} SELECT * FROM ({query}\n) report"
    if name := _find_first_referenced(created_tables, query):
        raise _unresolved_table_error(name)
    return Script(tuple(setup), query, tuple(closing))


def _find_first_referenced(names: Iterable[str], statement: str) -> str | None:
    tokens = set(re.findall(r"\w+", statement.lower()))
    return next(
        (name for name in names if tokens >= set(re.findall(r"\w+", name.lower()))),
        None,
    )


def _unresolved_table_error(name: str) -> ValueError:
    return ValueError(
        f"{name} would not exist when the server is asked for the report's columns; "
        "define it by a single CREATE TEMPORARY TABLE ... AS SELECT, or in a WITH clause"
    )
