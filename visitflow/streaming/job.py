"""Shared streaming infrastructure: file sources, micro-batch execution and checkpoint recovery.

No job uses a watermark, because late rows must never be dropped. Spark's checkpoint tracks the
files in each batch and replays the last batch after an interruption. Each job makes that replay
idempotent, either by writing absolute values or by passing the batch ID to its stored tables.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow import files
from visitflow.operators.joins import lookup_join
from visitflow.periods import local_today
from visitflow.sinks.stored_table import StoredTable, by_day
from visitflow.sources.schemas import get_schema_ddl
from visitflow.sources.tables import open_tables
from visitflow.workspace import materialize, new_temp_path, scratch_scope


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<source>/<table>.parquet``.

    The checkpoint and all tables are stored under ``target``; reusing a target resumes the job.
    ``files_per_batch`` limits the work lost to an interruption. Jobs that report through the
    current date call ``today`` each time they need it; it defaults to the date in Bangkok.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: str | os.PathLike,
        target: str | None = None,
        files_per_batch: int = 1000,
        today: Callable[[], date] = local_today,
    ) -> None:
        self.spark = spark
        self.source = os.fspath(source)
        self.tables = open_tables(spark, source)
        self.target = target or new_temp_path(spark, "stream")
        self.files_per_batch = files_per_batch
        self.today = today

    @property
    @abstractmethod
    def table(self) -> StoredTable:
        """The output table maintained by this job."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch to the stored tables."""

    def has_result(self) -> bool:
        """Return whether the table is readable. If not, :meth:`catch_up` runs an empty batch."""
        return self.table.exists()

    def result(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval ``every`` (e.g. ``"5 minutes"``).

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        if not self.has_result():
            self._run_batch(self.spark.createDataFrame([], self.stream().schema), None)
        return self.result()

    def arriving(self, table_name: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        relative_path = f"{table_name}.parquet"
        if not files.is_folder(self.spark, f"{self.source}/{relative_path}"):
            # The file source accepts a single file only as a glob pattern.
            relative_path = f"{{{relative_path}}}"
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file seen.
        reader = reader.option("maxFileAge", "36500d")
        return reader.schema(get_schema_ddl(table_name)).parquet(
            f"{self.source}/{relative_path}"
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int | None) -> None:
        # Compute the batch once and move it to the job's session, where AQE is enabled.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), batch_id)


class DeduplicationStore:
    """Tracks the IDs of processed rows to detect duplicates, however late they arrive.

    IDs are stored in Parquet to avoid unbounded executor state. They are partitioned by the date of
    ``timestamp_column``, which duplicates must share, so a batch reads only its own dates. Record
    IDs only after the rows have been counted, so a replay in between treats the same rows as new.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, timestamp_column: str
    ) -> None:
        self.ids = StoredTable(spark, path, partitioning=by_day(timestamp_column))
        self.id_column = id_column
        self.moment = timestamp_column

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows whose ID has not been recorded."""
        unseen_df = df.distinct()
        if self.ids.exists():
            seen_ids = self.ids.read_near(df).select(self.id_column)
            unseen_df = lookup_join(unseen_df, seen_ids, [self.id_column], "left_anti")
        return materialize(unseen_df)

    def record(self, df: DataFrame, batch_id: int | None) -> None:
        partition_date = F.to_date(self.moment).alias(self.moment)
        self.ids.append(df.select(self.id_column, partition_date), batch_id)
