"""Operational alerts for uncoded visits and delivery outages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.delivery.receipts import has_success_status
from visitflow.operators.frames import union_all
from visitflow.operators.intervals import filter_by_nearby_event, merge_intervals
from visitflow.operators.joins import lookup_join
from visitflow.periods import timestamp_literal
from visitflow.sinks.stored_table import Partitioning, StoredTable, by_day
from visitflow.streaming.job import DeduplicationStore, StreamJob
from visitflow.workspace import materialize

CODING_DEADLINE = timedelta(hours=24)
# Long enough to cover the overnight gap between two scheduled runs.
OUTAGE_GAP = timedelta(hours=18)

_CHANNEL_KEY = ("sender_id", "report_name")


class UncodedVisitsJob(StreamJob):
    """Tracks visits with no diagnosis loaded within a day of the visit's load time.

    An alert is raised as soon as its visit arrives, and resolved by a diagnosis loaded within the
    deadline, however late that record arrives. Alerts and diagnoses are partitioned using
    ``divide`` (by day by default). Each batch reads the partitions within a day of its rows and
    rewrites those whose alerts change.
    """

    def __init__(
        self, *args, divide: Callable[[str], Partitioning] = by_day, **kwargs
    ) -> None:
        super().__init__(*args, **kwargs)
        self.partitioning = divide("loaded_at")

    @property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.target}/alerts", ["visit_id"], self.partitioning
        )

    def stream(self) -> DataFrame:
        visits = self.arriving("ovst").select("visit_id", "hcode", "vn", "loaded_at")
        coded = self.arriving("ovstdiag").filter(
            (F.col("icd10") != "") & F.col("vn").isNotNull()
        )
        return union_all([visits, coded.select("vn", "loaded_at")])

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        is_visit = F.col("visit_id").isNotNull()
        new_diagnoses = batch_df.filter(~is_visit).select("vn", "loaded_at")
        diagnoses = StoredTable(
            self.spark, f"{self.target}/diagnoses", (), self.partitioning
        )
        diagnoses.append(new_diagnoses, batch_id)

        visits = batch_df.filter(is_visit).select(
            "visit_id", self.tables.facility(), "vn", "loaded_at"
        )
        new_alerts = _filter_by_coding_status(
            visits, diagnoses.read_near(_get_days_within_deadline(visits)), coded=False
        )
        resolved_alerts = None
        if self.table.exists():
            alerts = self.table.read_near(_get_days_within_deadline(new_diagnoses))
            resolved_alerts = _filter_by_coding_status(
                alerts, new_diagnoses, coded=True
            )
        self.table.upsert(new_alerts.distinct(), remove=resolved_alerts)


def _get_days_within_deadline(df: DataFrame) -> DataFrame:
    """Return the dates within ``CODING_DEADLINE`` of each row's load time."""
    loaded_at = F.col("loaded_at")
    days = F.sequence(
        F.to_date(loaded_at - CODING_DEADLINE), F.to_date(loaded_at + CODING_DEADLINE)
    )
    return df.select(F.explode(days).alias("loaded_at"))


def _filter_by_coding_status(
    visits: DataFrame, diagnoses: DataFrame, coded: bool
) -> DataFrame:
    return filter_by_nearby_event(
        visits, diagnoses, ["vn"], "loaded_at", CODING_DEADLINE, coded
    )


class OutagesJob(StreamJob):
    """Merges new failures into the stored outages. A late-arriving failure can merge two outages.

    Outages are partitioned by end date. A failure cannot extend an outage that ended more than
    ``OUTAGE_GAP`` earlier, so older partitions are pruned. Only changed partitions are rewritten.
    """

    @property
    def table(self) -> StoredTable:
        key = (*_CHANNEL_KEY, "ended_at")
        partitioning = by_day("ended_at")
        return StoredTable(self.spark, f"{self.target}/outages", key, partitioning)

    def stream(self) -> DataFrame:
        failures = self.arriving("post_receipts").filter(~has_success_status())
        return failures.select("receipt_id", *_CHANNEL_KEY, "sent_at", "status_code")

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        dedup_store = DeduplicationStore(
            self.spark, f"{self.target}/counted_receipts", "receipt_id", "sent_at"
        )
        failures = dedup_store.unseen(batch_df)
        intervals = failures.select(
            *_CHANNEL_KEY,
            F.col("sent_at").alias("started_at"),
            F.col("sent_at").alias("ended_at"),
            F.lit(1).alias("failures"),
            F.col("status_code").isNull().cast("int").alias("unreachable"),
        )
        existing = self._within_reach(intervals)
        intervals = existing.unionByName(intervals)
        merged = materialize(
            merge_intervals(
                intervals, _CHANNEL_KEY, "started_at", "ended_at", OUTAGE_GAP
            )
        )
        self.table.upsert(
            merged.subtract(existing), existing.subtract(merged), batch_id
        )
        dedup_store.record(failures, batch_id)

    def _within_reach(self, intervals: DataFrame) -> DataFrame:
        """Return the stored outages that could merge with the new intervals."""
        min_start, max_end = intervals.agg(
            F.min("started_at"), F.max("ended_at")
        ).first()
        if min_start is None or not self.table.exists():
            return intervals.limit(0)
        existing = self.table.read_from((min_start - OUTAGE_GAP).date().isoformat())
        candidates = existing.filter(
            F.col("started_at") <= timestamp_literal(max_end) + OUTAGE_GAP
        )
        channels = intervals.select(*_CHANNEL_KEY).distinct()
        return materialize(lookup_join(candidates, channels, _CHANNEL_KEY, "left_semi"))


def stream_uncoded_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List visits with no diagnosis within a day, since they can never count as repeat visits."""
    return UncodedVisitsJob(spark, source, target).catch_up()


def stream_delivery_outages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group the delivery failures received so far into outages per sender and report."""
    return OutagesJob(spark, source, target).catch_up()
