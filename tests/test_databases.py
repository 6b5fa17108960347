"""JDBC read tests against an in-memory Derby database. All hosts and credentials are fake."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from tests.building import HOME_FACILITY_CODE, TODAY, make_dataframe
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows, run_sql
from visitflow.delivery.federated import (
    run_federated_report,
    build_report_sql,
    sync_from_databases,
)
from visitflow.delivery.records import InvalidRecords
from visitflow.delivery.rehearsals import run_with_mock_receiver
from visitflow.plans.repeats import remed_summary
from visitflow.plans.repeats_sql import REMED_SUMMARY
from visitflow.plans.visit_types import visit_type_daily
from visitflow.plans.visit_types_sql import VISIT_TYPE_DAILY
from visitflow.reports import REMED, VISIT_TYPE
from visitflow.sources.databases import Database
from visitflow.sources.schemas import REPORT_COLUMNS
from visitflow.sources.scripts import plan_script
from visitflow.sources.statements import run_statements
from visitflow.sources.tables import open_tables

DB_CREDENTIALS = {
    "host": "db.invalid",
    "user": "reader",
    "password": "made-up",
    "name": "records",
}
DERBY_TYPES = {"string": "VARCHAR(200)", "timestamp_ntz": "TIMESTAMP"}


def create_derby_database(spark, tables) -> Database:
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    for table, df in tables.items():
        columns = ", ".join(
            f"{name} {DERBY_TYPES.get(dtype, dtype)}" for name, dtype in df.dtypes
        )
        statement.execute(f"CREATE TABLE {table} ({columns})")
        placeholders = ", ".join("?" for _ in df.columns)
        insert = connection.prepareStatement(
            f"INSERT INTO {table} VALUES ({placeholders})"
        )
        for row in as_tuples(df):
            for position, value in enumerate(row, 1):
                insert.setString(position, None if value is None else str(value))
            insert.execute()
    connection.close()
    return Database(url, connections=3)


@pytest.fixture(scope="module")
def originals(spark, awkward):
    """Return the source tables to load into Derby.

    Two clinical tables can be partitioned by row ID, one only by date, and one by neither.
    """
    tables = open_tables(spark, awkward)
    report_dfs = {
        name: tables[name].select(*columns) for name, columns in REPORT_COLUMNS.items()
    }
    return report_dfs | {"ovst": tables["ovst"], "ovstdiag": tables["ovstdiag"]}


@pytest.fixture(scope="module")
def database(spark, originals):
    return create_derby_database(spark, originals)


@pytest.mark.parametrize(
    ("kind", "url"),
    [
        ("mysql", "jdbc:mysql://db.invalid:3306/records"),
        (" MariaDB ", "jdbc:mysql://db.invalid:3306/records"),
        ("postgres", "jdbc:postgresql://db.invalid:5432/records"),
        ("POSTGRESQL", "jdbc:postgresql://db.invalid:5432/records"),
    ],
)
def test_connection_defaults_per_database_type(kind, url):
    server = Database.server(kind, **DB_CREDENTIALS)
    assert server.url == url
    assert server.options.get("characterEncoding") == (
        "utf8" if "mysql" in url else None
    )
    assert "made-up" not in repr(server)


def test_connection_defaults_can_be_overridden():
    server = Database.server(**DB_CREDENTIALS, port=1, charset="tis620")
    assert server.url == "jdbc:mysql://db.invalid:1/records"
    assert server.options["characterEncoding"] == "tis620"


def test_rejects_unknown_database_type_and_missing_settings():
    with pytest.raises(ValueError, match="sqlite"):
        Database.server("sqlite", **DB_CREDENTIALS)
    for setting in DB_CREDENTIALS:
        with pytest.raises(ValueError, match=setting):
            Database.server(**{**DB_CREDENTIALS, setting: ""})


@pytest.mark.parametrize(
    ("table", "tasks"), [("ovst", 3), ("opitemrece", 3), ("drugitems", 1)]
)
def test_large_tables_use_partitioned_reads(spark, database, table, tasks):
    assert database.read_table(spark, table).rdd.getNumPartitions() == tasks


def test_hash_partitions_cover_every_row_once(spark, awkward):
    procedures_df = open_tables(spark, awkward)["doctor_operation"]
    predicates = Database.server(**DB_CREDENTIALS, connections=3).visit_shares()
    partition_sizes = [
        procedures_df.filter(predicate).count() for predicate in predicates
    ]
    assert min(partition_sizes) > 0 and sum(partition_sizes) == procedures_df.count()


def test_table_without_id_or_date_uses_hash_partitioning(
    spark, database, originals, monkeypatch
):
    monkeypatch.setattr(
        "visitflow.sources.databases._VISIT_HASHES", {"ansi": "LENGTH(vn)"}
    )
    procedures_df = database.read_table(spark, "doctor_operation")
    assert procedures_df.rdd.getNumPartitions() == 3
    assert_same_rows(procedures_df, as_tuples(originals["doctor_operation"]))


def test_both_reports_run_on_jdbc_source(spark, database, awkward):
    assert_matches_sql(visit_type_daily(spark, database), awkward, VISIT_TYPE_DAILY)
    assert_matches_sql(remed_summary(spark, database), awkward, REMED_SUMMARY)


@pytest.mark.parametrize(
    ("report", "sql"),
    [(VISIT_TYPE, VISIT_TYPE_DAILY), (REMED, REMED_SUMMARY)],
    ids=["visit_type", "remed"],
)
def test_pushdown_queries_match_reference_sql(sample, awkward, report, sql):
    query = build_report_sql(report, "postgresql", TODAY)
    string_date_query = (
        f"SELECT * REPLACE (visit_date::VARCHAR AS visit_date) FROM ({query})"
    )
    for data_dir in (sample, awkward):
        assert_same_rows(
            run_sql(data_dir, string_date_query), as_tuples(run_sql(data_dir, sql))
        )


def test_federated_sync_combines_results_from_multiple_databases(spark, awkward):
    tables = open_tables(spark, awkward)
    lookups = {name: tables[name] for name in ("ovstist", "opdconfig")}
    home_filter = f"coalesce(hcode, '') IN ('', '{HOME_FACILITY_CODE}')"
    databases = [
        create_derby_database(
            spark, lookups | {"ovst": tables["ovst"].filter(site_filter)}
        )
        for site_filter in (home_filter, f"NOT {home_filter}")
    ]
    job = partial(sync_from_databases, spark, databases, VISIT_TYPE, TODAY)
    assert_matches_sql(
        run_with_mock_receiver(spark, VISIT_TYPE, job), awkward, VISIT_TYPE_DAILY
    )


def test_server_runs_setup_statements_before_custom_query(spark, database):
    statements = [
        "SET SCHEMA SYS;",
        "SELECT CURRENT SCHEMA AS hoscode, 'some day' AS visit_date FROM SYSIBM.SYSDUMMY1;",
    ]
    validated = run_federated_report(spark, [database], REMED, TODAY, statements)
    assert as_tuples(validated.valid_records()) == [("SYS", "some day", 0)]


@pytest.mark.parametrize("hot", [{}, {TODAY: 3000}, {None: 3000}])
def test_date_partitions_are_balanced_despite_outliers_and_cover_every_row_once(
    spark, hot
):
    counts_by_day = {
        TODAY - timedelta(offset): 10 + offset % 7 * 5 for offset in range(250)
    }
    counts_by_day |= {date(2005, 1, 1): 2, date(2062, 1, 1): 1, None: 9} | hot
    days = [day for day, row_count in counts_by_day.items() for _ in range(row_count)]
    df = make_dataframe(
        spark,
        [(str(vn), day) for vn, day in enumerate(days)],
        "vn string, vstdate date",
    )
    predicates = Database.server(**DB_CREDENTIALS).day_shares(
        counts_by_day, hashable=True
    )
    matches = as_tuples(
        df.selectExpr(*(f"coalesce({pred}, false)" for pred in predicates))
    )
    assert len(predicates) == 8 and {sum(row) for row in matches} == {1}
    assert max(map(sum, zip(*matches))) <= 2 * len(days) / 8


def test_empty_table_has_single_date_partition():
    assert Database.server(**DB_CREDENTIALS).day_shares({}) == ["1 = 1"]


def test_mysql_remed_query_matches_reference_sql(spark, awkward):
    # Spark SQL has the same REGEXP operator as MySQL, including how it treats a trailing newline.
    df = run_statements(
        open_tables(spark, awkward), [build_report_sql(REMED, "mysql", TODAY)]
    )
    string_date_df = df.withColumn("visit_date", df["visit_date"].cast("string"))
    assert_matches_sql(string_date_df, awkward, REMED_SUMMARY)


def test_returns_last_result_set_and_runs_cleanup_afterwards(spark, originals):
    staged_df = make_dataframe(
        spark, [("A", "some day")], "hoscode string, visit_date string"
    )
    database = create_derby_database(
        spark, {"staged": staged_df, "opdconfig": originals["opdconfig"]}
    )
    statements = ["SELECT * FROM staged -- the report", "DROP TABLE staged;"]
    validated = run_federated_report(spark, [database], REMED, TODAY, statements)
    assert as_tuples(validated.valid_records()) == [("A", "some day", 0)]
    with pytest.raises(Exception, match="STAGED"):
        database.read_query(spark, statements[0])


def test_temporary_tables_are_inlined_into_query(empty):
    script = plan_script(
        [
            "SET NAMES utf8",
            "CREATE TEMPORARY TABLE home AS SELECT hospitalcode FROM opdconfig;",
            "SELECT count(*) FROM home",
            "create temp view twice as (select * from home union all select * from home)",
            "WITH counted AS (SELECT min(hospitalcode), count(*) FROM twice) SELECT * FROM counted",
            "DROP TEMPORARY TABLE home",
        ]
    )
    assert (script.setup, script.closing) == (("SET NAMES utf8",), ())
    assert as_tuples(run_sql(empty, script.query)) == [(HOME_FACILITY_CODE, 2)]


@pytest.mark.parametrize(
    "setup",
    [
        ["CREATE TEMPORARY TABLE steps (n INT)", "INSERT INTO steps VALUES (1)"],
        ["CREATE TEMPORARY TABLE steps AS SELECT 1 AS n", "UPDATE steps SET n = 2"],
        ["CREATE TABLE steps AS SELECT 1 AS n"],
    ],
)
def test_unsupported_setup_raises_descriptive_error(setup):
    with pytest.raises(ValueError, match="steps would not exist"):
        plan_script([*setup, "SELECT * FROM steps"])


def test_duplicate_key_across_databases_fails_before_sending(spark, database):
    with pytest.raises(InvalidRecords, match="several databases report"):
        sync_from_databases(
            spark, [database, database], VISIT_TYPE, TODAY, destination=None
        )
