"""Persistence of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from visitflow.files import resolve_hadoop_path

# Small row groups let several tasks read one materialized file in parallel.
_ROW_GROUP_BYTES = 8 * 2**20

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="visitflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/visitflow/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all downstream steps see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, scoped: bool = True
) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Unlike a checkpoint, Parquet provides size statistics for join planning and supports column
    pruning. The result is bound to ``spark``, which defaults to the session of ``df``. The files are
    deleted on application exit or, if ``scoped``, when the enclosing :func:`scratch_scope` exits.
    """
    spark = spark or df.sparkSession
    temp_dir = new_temp_path(spark, "scratch")
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(temp_dir)
    scoped_dirs = _scoped_folders.get() if scoped else None
    if scoped_dirs is None:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.deleteOnExit(path)
    else:
        scoped_dirs.append(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scoped temporary files that :func:`materialize` wrote inside the block."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in scoped_dirs:
            fs, path = resolve_hadoop_path(spark, temp_dir)
            fs.delete(path, True)
