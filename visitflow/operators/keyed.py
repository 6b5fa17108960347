"""Per-key deduplication, aggregation, ranking and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_row_by(order_by: Sequence[str], other_cols: Sequence[str]) -> Column:
    """Aggregate to a struct of the last row when sorted by ``order_by``. Nulls sort first."""
    return F.max(F.struct(*order_by, *other_cols))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. Ties are broken deterministically by the other columns, regardless of input order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(last_row_by(order_by, other_cols).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*df.columns)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving its data type."""
    value_fields = [field for field in df.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in value_fields
    ]
    return df.groupBy(*keys).agg(*sums)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in a ``place`` column.

    Spark limits each group to ``n`` rows per task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows uniformly from each group, keeping all rows of smaller groups.

    Rows are ranked by a hash of the seed and ``id_cols``, so the sample is stable across input
    orderings and task retries.
    """
    sample_hash = F.xxhash64(F.lit(seed), *id_cols)
    return get_top_n_per_group(df, keys, [sample_hash, *id_cols], n).drop("place")
