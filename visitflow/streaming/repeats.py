"""Streaming updates of repeat-medication counts from drug lines, diagnoses and procedures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.periods import Period, analysis_day
from visitflow.plans.baskets import drug_lines
from visitflow.plans.pairing import DEFAULT_RULES, RepeatRules, RepeatSearch
from visitflow.plans.repeats import summarize_repeats
from visitflow.sinks.stored_table import (
    StoredTable,
    combine_partitionings,
    partition_by_hash,
    partition_by_month,
    report_table,
)
from visitflow.sources.schemas import REPORT_COLUMNS
from visitflow.streaming.job import StreamJob
from visitflow.workspace import materialize

_LINES_TABLE = "opitemrece"
_STREAMED_TABLES = (_LINES_TABLE, "ovstdiag", "doctor_operation")


class RemedJob(StreamJob):
    """Recomputes repeat medications only for the patients affected by each batch.

    A late row can create or invalidate a repeat up to a full lookback window later, so counts are
    not additive. The job stores the input rows and each patient's repeat days instead.
    ``today`` is called for every batch; when the date changes, all patients are recomputed once.

    Lines are partitioned by month and hashed into ``buckets`` by patient; repeat days are bucketed
    by patient. Visit details (diagnoses, procedures, patient) are bucketed by visit number. A batch
    reads only the buckets of its patients and their visits, and only the months covered by the
    reporting period and its lookback.
    """

    def __init__(
        self, *args, rules: RepeatRules = DEFAULT_RULES, buckets: int = 32, **kwargs
    ) -> None:
        super().__init__(*args, **kwargs)
        self.rules = rules
        self.by_patient = partition_by_hash("hn", buckets)
        line_partitioning = combine_partitionings(
            partition_by_month("vstdate"), self.by_patient
        )
        visit_partitioning = partition_by_hash("vn", buckets)
        self.lines = StoredTable(
            self.spark, f"{self.target}/lines", partitioning=line_partitioning
        )
        self.visits = StoredTable(
            self.spark, f"{self.target}/visits", partitioning=visit_partitioning
        )

    @property
    def table(self) -> StoredTable:
        return report_table(self.spark, f"{self.target}/counts")

    def has_result(self) -> bool:
        is_today = F.col("visit_date") == self.today().isoformat()
        return self.table.exists() and not self.table.read().filter(is_today).isEmpty()

    def stream(self) -> DataFrame:
        streams = {name: self.arriving(name) for name in _STREAMED_TABLES}
        lookback_start = (
            Period.trailing(self.today())
            .extended_back(self.rules.lookback.max_gap)
            .first
        )
        streams[_LINES_TABLE] = drug_lines(
            self.tables.replacing(**streams), Period(first=lookback_start)
        )
        return union_all(
            df.select(F.lit(name).alias("table_name"), *REPORT_COLUMNS[name])
            for name, df in streams.items()
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.lines.append(_select_table_rows(batch_df, _LINES_TABLE), batch_id)
        visit_details = (
            batch_df.select("table_name", "vn", "hn", "icd10")
            .dropna(subset="vn")
            .distinct()
        )
        self.visits.append(visit_details, batch_id)

        period = Period.trailing(self.today())
        scan_period = period.extended_back(self.rules.lookback.max_gap)
        path = f"{self.target}/repeat_days/{period.last}"
        repeat_days = StoredTable(self.spark, path, ["hn"], self.by_patient)
        if repeat_days.exists():
            patients = materialize(self._patients_concerned(batch_df))
            months = F.array_distinct(
                F.transform(scan_period.days(), lambda day: F.trunc(day, "month"))
            )
            candidate_lines = self.lines.read_near(
                patients.withColumn("vstdate", F.explode(months))
            )
            lines = materialize(
                lookup_join(candidate_lines, patients, ["hn"], "left_semi")
            )
            updates = self._repeat_days(lines, self.visits.read_near(lines), period)
            repeat_days.upsert(updates, remove=patients)
        else:
            lines = self.lines.read_from(f"{scan_period.first:%Y-%m}")
            repeat_days.replace(self._repeat_days(lines, self.visits.read(), period))
        self.table.upsert(summarize_repeats(repeat_days.read(), self.tables, period))

    def _patients_concerned(self, batch_df: DataFrame) -> DataFrame:
        """Return patients with a new line, or a line on a visit with a new diagnosis or procedure."""
        updated_visits = (
            batch_df.filter(F.col("table_name") != _LINES_TABLE)
            .select("vn")
            .dropna()
            .distinct()
        )
        visit_details = lookup_join(
            self.visits.read_near(updated_visits), updated_visits, ["vn"], "left_semi"
        )
        return (
            union_all([batch_df.select("hn"), visit_details.select("hn")])
            .dropna()
            .distinct()
        )

    def _repeat_days(
        self, lines: DataFrame, visit_details: DataFrame, period: Period
    ) -> DataFrame:
        frames = {
            name: (
                lines
                if name == _LINES_TABLE
                else _select_table_rows(visit_details, name)
            )
            for name in _STREAMED_TABLES
        }
        search = RepeatSearch(self.tables.replacing(**frames), period, self.rules)
        return search.repeats().select("hn", "vstdate").distinct()


def _select_table_rows(df: DataFrame, table_name: str) -> DataFrame:
    return df.filter(F.col("table_name") == table_name).select(
        *REPORT_COLUMNS[table_name]
    )


def stream_remed_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the 15-day repeat-medication counts with all available input."""
    return RemedJob(spark, source, target, today=analysis_day).catch_up()
