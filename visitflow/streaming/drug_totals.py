"""Daily dispensed totals per drug, from billing line items with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.keyed import sum_by_key
from visitflow.periods import ALL_DATES
from visitflow.plans.baskets import drug_lines
from visitflow.sinks.stored_table import StoredTable, partition_by_month
from visitflow.streaming.job import DeduplicationStore, StreamJob

_KEY = ("vstdate", "icode")


class DrugTotalsJob(StreamJob):
    """Deduplicates drug line items and adds them to the daily totals."""

    @property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.target}/totals", _KEY, partition_by_month("vstdate")
        )

    def stream(self) -> DataFrame:
        tables = self.tables.replacing(opitemrece=self.arriving("opitemrece"))
        return drug_lines(tables, ALL_DATES).select(
            "line_id", *_KEY, "qty", "loaded_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        dedup_store = DeduplicationStore(
            self.spark, f"{self.target}/counted_lines", "line_id", "loaded_at"
        )
        new_lines = dedup_store.unseen(batch_df)
        totals = new_lines.groupBy(*_KEY).agg(
            F.count("*").alias("line_count"), F.sum("qty").alias("total_qty")
        )
        self.table.merge(
            totals, lambda old, new: sum_by_key(old.unionByName(new), _KEY), batch_id
        )
        dedup_store.record(new_lines, batch_id)


def stream_drug_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the daily totals per drug, counting each line item exactly once."""
    return DrugTotalsJob(spark, source, target).catch_up()
