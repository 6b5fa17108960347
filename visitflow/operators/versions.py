"""Conversion of an update log into versions with validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.joins import lookup_join
from visitflow.workspace import materialize


def build_change_history(
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return rows that change their key's ``tracked_cols``, with ``version_no`` and ``valid_to``.

    ``order_by`` must be unique within a key and start with the timestamp column. ``valid_to`` is
    the timestamp of the key's next version, or null for the latest version.

    One window per key would put all updates of a hot key in a single task. Instead, the log is
    range-partitioned into similarly sized partitions, changes are detected within each, and one
    summary row per key and partition is used to reconcile versions across partition boundaries.
    """
    time_col = order_by[0]
    partition_cols = [*keys, "_slice"]
    partitioned = materialize(
        updates.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    state = F.struct(*tracked_cols)
    changes = materialize(
        partitioned.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("_changed")
        .withColumns(
            {"_no": F.row_number().over(window), "_next": F.lead(time_col).over(window)}
        )
    )

    # A partition's first row is a false change if the previous partition ended in the same state.
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = cross_partition_window.rowsBetween(1, Window.unboundedFollowing)
    is_unchanged = F.col("first").eqNullSafe(F.lag("last").over(cross_partition_window))
    first_change_at = F.when(F.col("_skip") == 0, F.col("first_at")).otherwise(
        F.col("second_at")
    )
    partition_summaries = (
        changes.groupBy(*partition_cols)
        .agg(
            F.count("*").alias("changes"),
            F.min_by(state, "_no").alias("first"),
            F.max_by(state, "_no").alias("last"),
            F.min(time_col).alias("first_at"),
            F.min("_next").alias("second_at"),
        )
        .withColumn("_skip", is_unchanged.cast("int"))
        .select(
            *partition_cols,
            "_skip",
            F.sum(F.col("changes") - F.col("_skip"))
            .over(preceding_window)
            .alias("_before"),
            F.min(first_change_at).over(following_window).alias("_after"),
        )
    )
    version_no = F.zeroifnull("_before") + F.col("_no") - F.col("_skip")
    return (
        lookup_join(changes, partition_summaries, partition_cols)
        .filter(F.col("_no") > F.col("_skip"))
        .select(
            *updates.columns,
            version_no.cast("int").alias("version_no"),
            F.coalesce("_next", "_after").alias("valid_to"),
        )
    )
