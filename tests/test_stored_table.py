"""Tests for upserts, atomic loads and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import PowerCut, make_dataframe, power_cut
from tests.comparing import assert_same_rows
from visitflow import files
from visitflow.operators.keyed import sum_by_key
from visitflow.sinks.stored_table import StoredTable, report_table
from visitflow.workspace import materialize, scratch_scope, get_shared_folder

INITIAL_ROWS = [
    ("a", "2026-03-31", 1),
    ("a", "2026-04-01", 2),
    ("b", "2026-04-01", 3),
    (None, "soon", 4),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, values, "hoscode string, visit_date string, n bigint"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = report_table(spark, str(tmp_path / "a table"))
    stored_table.upsert(rows(*INITIAL_ROWS))
    return stored_table


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    table, rows
):
    dirs_before = set(table.folders())
    snapshot_df = table.read()
    changes = [("a", "2026-04-01", 0), ("c", "2026-05-01", 5), (None, "soon", 6)]
    for _ in range(2):
        table.upsert(rows(*changes))
        assert_same_rows(table.read(), [INITIAL_ROWS[0], INITIAL_ROWS[2], *changes])
    assert [Path(path).name for path in dirs_before & set(table.folders())] == [
        "month=2026-03"
    ]
    assert_same_rows(snapshot_df, INITIAL_ROWS)


def test_deleting_all_rows_preserves_schema_and_allows_upserts(table, rows):
    table.upsert(rows(), remove=table.read())
    assert (
        table.read().columns == ["hoscode", "visit_date", "n"]
        and table.read().isEmpty()
    )
    table.upsert(rows(INITIAL_ROWS[0]))
    assert_same_rows(table.read(), INITIAL_ROWS[:1])


def test_only_new_keys_are_inserted(table, rows):
    table.insert_new(rows(("a", "2026-04-01", 9), ("c", "2026-04-01", 9)))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("c", "2026-04-01", 9)])


def test_failed_or_interrupted_load_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException, match="made up"):
        table.replace(
            rows(*INITIAL_ROWS).withColumn("n", F.raise_error("made up").cast("bigint"))
        )
    with pytest.raises(PowerCut), power_cut(after_commits=0):
        table.upsert(rows(("a", "2026-04-01", 9)))
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert [Path(path).name for path in table.superseded_folders()] == ["month=2026-04"]


def test_batch_id_keeps_writes_idempotent_after_table_rewrite(table, rows):
    def sum_counts(existing_df, incoming_df):
        return sum_by_key(existing_df.union(incoming_df), table.key)

    for _ in range(2):
        table.merge(rows(("a", "2026-03-31", 10)), sum_counts, batch=0)
        table.append(rows(("z", "2026-03-31", 1)), batch=1)
        table.replace(table.read())
    assert_same_rows(
        table.read(),
        [("a", "2026-03-31", 11), ("z", "2026-03-31", 1), *INITIAL_ROWS[1:]],
    )


def test_partition_is_compacted_after_too_many_loads(table, rows, monkeypatch):
    monkeypatch.setattr("visitflow.sinks.stored_table.MAX_LOADS_PER_PARTITION", 2)
    new_rows = [("c", "2026-04-02", 1), ("d", "2026-04-02", 1)]
    for row in new_rows:
        table.append(rows(row))
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)
    assert len(table.folders()) == 3


def test_compaction_skips_already_compacted_rows(table, rows, monkeypatch):
    monkeypatch.setattr("visitflow.sinks.stored_table.MAX_LOADS_PER_PARTITION", 2)
    new_rows = [(hoscode, "2026-04-02", 1) for hoscode in "cdefg"]
    for row in new_rows[:2]:
        table.append(rows(row))
    compacted_dirs = set(table.folders())
    for row in new_rows[2:]:
        table.append(rows(row))
    assert (
        compacted_dirs < set(table.folders())
        and len(table.folders()) == len(compacted_dirs) + 1
    )
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)


def test_replace_does_not_delete_existing_files(table, rows):
    paths_before = set(Path(table.path).rglob("*"))
    table.replace(rows(INITIAL_ROWS[0]))
    assert_same_rows(table.read(), INITIAL_ROWS[:1])
    assert paths_before <= set(Path(table.path).rglob("*"))


def test_find_max_name_returns_latest_version(spark, tmp_path):
    assert files.find_max_name(spark, str(tmp_path), "*.json") is None
    for name in ["_draft-1", *(f"{i * 7 % 300:010}.json" for i in range(300))]:
        (tmp_path / name).touch()
    assert files.find_max_name(spark, str(tmp_path), "*.json") == "0000000299.json"


def test_invalid_operations_raise_errors(spark, table, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()
    with pytest.raises(ValueError, match="without a key"):
        StoredTable(spark, str(tmp_path / "keyless")).upsert(rows(*INITIAL_ROWS))
    with pytest.raises(ValueError, match="divided"):
        StoredTable(spark, table.path, table.key).upsert(rows(*INITIAL_ROWS))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows(*INITIAL_ROWS).drop("n"))
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{table.path}/versions", "0000000001.json", "{}")


def test_scratch_files_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = get_file_path(materialize(outer_df))
        assert inner_path.is_relative_to(urlsplit(get_shared_folder(spark)).path)
    assert get_file_path(outer_df).exists() and not inner_path.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_directory(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
