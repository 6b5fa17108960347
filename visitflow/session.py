"""SparkSession setup and the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# All settings the jobs depend on are defined in this file. These can be set on a running session.
SKEW_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
RUNTIME_SETTINGS = {
    # JSON allows duplicate keys. Without this, bodies that contain them are treated as invalid.
    "spark.sql.variant.allowDuplicateKeys": "true",
    **SKEW_SETTINGS,
    # Prefer shuffled hash join to sort-merge join when no partition exceeds this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Static settings, which take effect only at session startup.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Refreshes and micro-batches rerun plans whose generated classes exceed the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Hash tables for this many narrow rows use a few hundred megabytes per task.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = {**START_SETTINGS, **RUNTIME_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("visitflow").config(map=conf)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session. Jobs do not call this automatically."""
    for name, value in RUNTIME_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_settings_for_row_count(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return runtime settings that scale scan and shuffle partition counts with ``row_count``.

    A high-cardinality aggregation holds a task's entire partition in memory. Spark sizes partitions
    by compressed bytes, which greatly underestimates memory use, and never exceeds the configured
    partition count.
    """
    num_partitions = str(
        max(ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    )
    return {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
