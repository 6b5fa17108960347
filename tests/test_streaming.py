"""Each stream ends with the batch result, whatever the order of arrival and wherever it stops."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.awkward_tables import generate_edge_case_tables
from tests.building import TODAY, make_arrow_table, power_cut, write_tables
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows
from visitflow.periods import analysis_day, local_today
from visitflow.plans.repeats_sql import REMED_SUMMARY, build_summary_sql
from visitflow.plans.visit_types_sql import VISIT_TYPE_DAILY
from visitflow.receiver.loads import quarantine_table, receive_visit_types
from visitflow.receiver.receiver_sql import RECEIVED_VISIT_TYPES_WITH_TALLY
from visitflow.streaming import streaming_sql
from visitflow.streaming.alerts import OutagesJob, UncodedVisitsJob
from visitflow.streaming.drug_totals import DrugTotalsJob
from visitflow.streaming.receiver import ReceiverJob
from visitflow.streaming.repeats import RemedJob
from visitflow.streaming.visit_types import EditedCountsJob, VisitCountsJob

# Each job's streamed tables and final result.
JOBS = {
    VisitCountsJob: (["ovst"], VISIT_TYPE_DAILY),
    EditedCountsJob: (["ovst_edits"], streaming_sql.EDITED_VISIT_COUNTS),
    RemedJob: (["opitemrece", "ovstdiag", "doctor_operation"], REMED_SUMMARY),
    ReceiverJob: (["api_requests"], RECEIVED_VISIT_TYPES_WITH_TALLY),
    DrugTotalsJob: (["opitemrece"], streaming_sql.DRUG_TOTALS),
    UncodedVisitsJob: (["ovst", "ovstdiag"], streaming_sql.UNCODED_VISITS),
    OutagesJob: (["post_receipts"], streaming_sql.DELIVERY_OUTAGES),
}


class StreamingFileSource:
    """A folder of tables in which the streamed ones arrive in two shuffled halves."""

    def __init__(self, folder: Path, streamed: list[str], **tables: list[dict]) -> None:
        self.folder = folder
        self.tables = generate_edge_case_tables(seed=2) | tables
        folder.mkdir()
        for name, rows in self.tables.items():
            if name in streamed:
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, names: list[str], half: int) -> None:
        for name in names:
            rows = make_arrow_table(name, self.tables[name][half::2])
            pq.write_table(rows, self.folder / f"{name}.parquet" / f"{half}.parquet")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_stays_right_through_disorder_and_a_stop_after_every_commit(
    spark, tmp_path, job
):
    streamed, sql = JOBS[job]
    feed = StreamingFileSource(tmp_path / "in", streamed)
    target = tmp_path / "out"

    def catch_up():
        return job(spark, feed.folder, str(target), today=analysis_day).catch_up()

    feed.deliver(streamed, 0)
    assert_matches_sql(catch_up(), feed.folder, sql)

    feed.deliver(streamed[:1], 1)
    for stops in count():
        try:
            with power_cut(after_commits=stops):
                result = catch_up()
            break
        except StreamingQueryException as error:
            assert "PowerCut" in str(error)
    assert stops > 0
    assert_matches_sql(result, feed.folder, sql)

    if streamed[1:]:
        feed.deliver(streamed[1:], 1)
        assert_matches_sql(catch_up(), feed.folder, sql)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_replaying_a_finished_batch_changes_nothing(spark, awkward, job):
    class Replaying(job):
        def apply(self, rows, batch):
            super().apply(rows, batch)
            super().apply(rows, batch)

    result = Replaying(spark, awkward, today=analysis_day).catch_up()
    assert_matches_sql(result, awkward, JOBS[job][1])


def test_a_stream_can_start_without_input_and_takes_files_of_any_age(spark, tmp_path):
    feed = StreamingFileSource(tmp_path / "in", ["opitemrece"])
    job = DrugTotalsJob(spark, feed.folder)
    assert job.catch_up().isEmpty()
    feed.deliver(["opitemrece"], 0)
    job.catch_up()
    feed.deliver(["opitemrece"], 1)
    os.utime(feed.folder / "opitemrece.parquet" / "1.parquet", (1e9, 1e9))
    assert_matches_sql(job.catch_up(), feed.folder, streaming_sql.DRUG_TOTALS)


def test_the_repeat_stream_moves_on_with_the_calendar_even_without_new_rows(
    spark, awkward
):
    yesterday = RemedJob(spark, awkward, today=lambda: date(2026, 5, 1))
    assert_matches_sql(
        yesterday.catch_up(), awkward, build_summary_sql("2026-04-17", "2026-05-01")
    )
    counts = RemedJob(
        spark, awkward, yesterday.target, today=lambda: date(2026, 5, 2)
    ).catch_up()
    assert counts.count() == 16
    assert_matches_sql(
        counts.filter("visit_date > '2026-04-17'"), awkward, REMED_SUMMARY
    )


def test_a_late_diagnosis_withdraws_its_alert_and_rewrites_only_that_day(
    spark, tmp_path
):
    feed = StreamingFileSource(tmp_path / "in", ["ovst", "ovstdiag"])
    feed.tables["ovst"] = [
        {"vn": "V", "loaded_at": datetime(2026, 4, day)} for day in (1, 2)
    ]
    feed.tables["ovstdiag"] = [
        {"vn": "V", "icd10": "I10", "loaded_at": datetime(2026, 4, 3)}
    ]
    pq.write_table(
        make_arrow_table("ovst", feed.tables["ovst"]),
        feed.folder / "ovst.parquet" / "all",
    )
    job = UncodedVisitsJob(spark, feed.folder)
    assert job.catch_up().count() == 2
    first_day, _ = job.table.folders()
    feed.deliver(["ovstdiag"], 0)
    assert as_tuples(job.catch_up().select("visit_id")) == [(1,)]
    assert job.table.folders() == [first_day]


def test_the_running_receiver_quarantines_what_a_batch_load_would(spark, tmp_path):
    feed = StreamingFileSource(tmp_path / "in", ["api_requests"])
    for half in (0, 1):
        feed.deliver(["api_requests"], half)
    job = ReceiverJob(spark, feed.folder, files_per_batch=1)
    running = job.start(every="100 milliseconds")
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    receive_visit_types(spark, feed.folder, str(tmp_path / "batch"))
    expected = as_tuples(quarantine_table(spark, str(tmp_path / "batch")).read())
    assert_same_rows(quarantine_table(spark, job.target).read(), expected)


def make_row_for_day(day: int, row_id: int) -> dict:
    """A made-up row that fits every table, with its own patient, visit and sender for each day."""
    moment = datetime.combine(TODAY - timedelta(day), time(12))
    return {
        **dict.fromkeys(["line_id", "diag_id", "edit_id", "receipt_id"], row_id),
        **dict.fromkeys(["vstdate", "loaded_at", "edited_at", "sent_at"], moment),
        **{
            "visit_id": day * 10_000,
            "sender_id": day,
            "hn": f"P{day}",
            "vn": f"V{day}",
        },
        **{
            "icode": "A",
            "qty": 1,
            "icd10": "I10",
            "edit_kind": "update",
            "report_name": "remed",
        },
    }


@pytest.mark.parametrize(
    ("job", "most_read"),
    # A bucket in each month; an id range; a day; a day and its neighbours; the days since.
    {
        RemedJob: 3,
        EditedCountsJob: 1,
        DrugTotalsJob: 1,
        UncodedVisitsJob: 3,
        OutagesJob: 5,
    }.items(),
)
def test_one_late_row_reads_and_rewrites_only_its_own_partitions(
    spark, tmp_path, monkeypatch, job, most_read
):
    streamed, target = JOBS[job][0], tmp_path / "out"
    history = [make_row_for_day(day, row_id=day) for day in range(40)]
    feed = StreamingFileSource(
        tmp_path / "in", streamed, ovst=history, drugitems=[{"icode": "A"}]
    )
    for name in streamed:
        pq.write_table(
            make_arrow_table(name, history),
            feed.folder / f"{name}.parquet" / "0.parquet",
        )
    job(spark, feed.folder, str(target), today=analysis_day).catch_up()
    before = set(target.rglob("*=*"))
    read = set()
    open_parquet = DataFrameReader.parquet
    assert len(before) >= 40

    def noting(reader, *paths):
        read.update(map(Path, paths))
        return open_parquet(reader, *paths)

    def most_in_a_table(folders: set[Path]) -> int:
        partitions = {(folder.parents[2], folder.name) for folder in folders}
        return max(Counter(table for table, _ in partitions).values(), default=0)

    monkeypatch.setattr(DataFrameReader, "parquet", noting)
    late = make_arrow_table(streamed[0], [make_row_for_day(3, row_id=99)])
    pq.write_table(late, feed.folder / f"{streamed[0]}.parquet" / "1.parquet")
    result = job(spark, feed.folder, str(target), today=analysis_day)
    result.start().awaitTermination()
    assert 0 < most_in_a_table(read & before) <= most_read
    # The repeat report's own 15 records, which span two months, are always restated.
    report = set(target.glob("counts/loads/*/*")) if job is RemedJob else set()
    assert most_in_a_table(set(target.rglob("*=*")) - before - report) <= 1
    assert feed.folder / "ovst.parquet" not in read
    assert_matches_sql(result.result(), feed.folder, JOBS[job][1])


def test_the_counts_follow_the_calendar_across_midnight_in_bangkok(spark, tmp_path):
    days = [date(2026, 5, 2), date(2026, 5, 3), local_today() + timedelta(2)]
    source = write_tables(
        tmp_path, ovst=[{"vstdate": datetime.combine(d, time())} for d in days]
    )
    now = datetime(2026, 5, 2, 16, 59, 59, tzinfo=UTC)
    job = VisitCountsJob(spark, source, today=partial(local_today, clock=lambda: now))
    assert job.catch_up().count() == 1
    now += timedelta(seconds=1)
    assert job.catch_up().count() == 2
    by_default = VisitCountsJob(spark, source, job.target).catch_up()
    assert by_default.count() == sum(day <= local_today() for day in days)
