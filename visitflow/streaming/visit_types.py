"""Streaming updates of daily visit-type counts from visits and their corrections."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import sum_by_key
from visitflow.periods import REPORTED_PERIOD, REPORTING_START, Period, analysis_day
from visitflow.plans.visit_types import filter_visits_by_period, aggregate_visit_types
from visitflow.reports import REPORT_KEY, VISIT_TYPE
from visitflow.session import changed_settings
from visitflow.sinks.stored_table import StoredTable, partition_by_range, report_table
from visitflow.streaming.job import StreamJob
from visitflow.warehouse.visits import EDITABLE_COLUMNS, apply_edits, get_latest_edits
from visitflow.workspace import materialize

_start_lock = Lock()


class _CountsJob(StreamJob):
    """Base class for jobs that produce the visit-type report through the current date.

    Future-dated visits are counted and stored, but excluded from the result until their date.
    """

    def __init__(
        self, *args, period: Period = Period(REPORTING_START), **kwargs
    ) -> None:
        super().__init__(*args, **kwargs)
        self.period = period

    @property
    def table(self) -> StoredTable:
        return report_table(self.spark, f"{self.target}/counts")

    def result(self) -> DataFrame:
        on_or_before_today = F.col("visit_date") <= self.today().isoformat()
        return self.table.read().filter(on_or_before_today).select(*VISIT_TYPE.columns)

    def tally(self, weighted_visits: DataFrame) -> DataFrame:
        counts = aggregate_visit_types(
            filter_visits_by_period(weighted_visits, self.period), self.tables
        )
        return counts.withColumn("visit_date", F.col("visit_date").cast("string"))


class VisitCountsJob(_CountsJob):
    """Streaming aggregation of visits, with one state row per facility and day."""

    output_mode = "update"

    def __init__(self, *args, state_partitions: int = 8, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self.state_partitions = state_partitions

    def stream(self) -> DataFrame:
        return self.tally(self.arriving("ovst").withColumn("weight", F.lit(1)))

    def start(self, every: str | None = None) -> StreamingQuery:
        # Use few partitions: tasks aggregate before the shuffle, the state is small, and each state
        # partition costs a commit per batch. The count is fixed when the stream first starts.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with _start_lock, changed_settings(self.spark, shuffle_conf):
            return super().start(every)

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.upsert(batch_df)


class EditedCountsJob(_CountsJob):
    """Counts the unedited visits, then applies edits by retracting old states and adding new ones.

    Visits are snapshotted once, on the first run. Visits and edits are range-partitioned into at
    most ``max_partitions`` ranges of ``ids_per_partition`` visit IDs, and a batch reads only the
    partitions that its edits affect.
    """

    def __init__(
        self, *args, ids_per_partition: int = 8192, max_partitions: int = 4096, **kwargs
    ) -> None:
        super().__init__(*args, **kwargs)
        id_partitioning = partition_by_range(
            "visit_id", ids_per_partition, max_partitions
        )
        self.visits = StoredTable(
            self.spark, f"{self.target}/visits", partitioning=id_partitioning
        )
        self.edits = StoredTable(
            self.spark, f"{self.target}/edits", partitioning=id_partitioning
        )

    def stream(self) -> DataFrame:
        return self.arriving("ovst_edits")

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        if not self.table.exists():
            self.visits.replace(
                self.tables["ovst"].groupBy("visit_id", *EDITABLE_COLUMNS).count()
            )
            self.table.replace(
                self.tally(self.visits.read().withColumnRenamed("count", "weight"))
            )

        new_edits = materialize(get_latest_edits(batch_df))

        def read_affected_rows(table: StoredTable) -> DataFrame:
            visit_ids = new_edits.select("visit_id")
            return lookup_join(
                table.read_near(visit_ids), visit_ids, ["visit_id"], "left_semi"
            )

        original_visits = materialize(read_affected_rows(self.visits))
        stored_edits = (
            read_affected_rows(self.edits)
            if self.edits.exists()
            else new_edits.limit(0)
        )
        previous_edits = get_latest_edits(stored_edits)
        latest_edits = get_latest_edits(previous_edits.unionByName(new_edits))
        retractions = apply_edits(original_visits, previous_edits).withColumn(
            "weight", -F.col("count")
        )
        additions = apply_edits(original_visits, latest_edits).withColumn(
            "weight", F.col("count")
        )

        # Append edits last: a replay after a stop between these writes must see the same prior edits.
        self.table.merge(
            self.tally(retractions.unionByName(additions)), _apply_deltas, batch_id
        )
        self.edits.append(new_edits, batch_id)


def _apply_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return sum_by_key(stored.unionByName(changes), REPORT_KEY).filter(
        F.col("all_types") > 0
    )


def stream_visit_type_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the daily visit-type counts with all available visits."""
    job = VisitCountsJob(
        spark, source, target, period=REPORTED_PERIOD, today=analysis_day
    )
    return job.catch_up()


def stream_edited_visit_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the daily visit-type counts with all available corrections and cancellations."""
    job = EditedCountsJob(
        spark, source, target, period=REPORTED_PERIOD, today=analysis_day
    )
    return job.catch_up()
