"""Helpers to create, union and repartition DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding a Python task."""

    def to_struct(row: Sequence[object]) -> Column:
        fields = zip(row, schema.items(), strict=True)
        return F.struct(
            *(F.lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields)
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row processing.

    Spark sizes scan tasks by compressed bytes, so text that compresses well can leave most cores
    idle. A scan that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
