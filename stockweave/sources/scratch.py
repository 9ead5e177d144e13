"""Intermediate results materialized in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it against executor loss, and gives the
optimizer accurate size statistics for choosing downstream join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stockweave.session import temporary_config
from stockweave.sources import files

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


class Counted(NamedTuple):
    """A DataFrame and an aggregate metric observed while it was written."""

    rows: DataFrame
    total: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stockweave-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stockweave/{prefix}-{uuid4().hex}"


def write_counted(df: DataFrame, path: str, total: Column | None = None) -> Counted:
    """Write a new Parquet directory and read it back. ``total`` defaults to the row count."""
    observation = Observation()
    total = count("*") if total is None else total
    df.observe(observation, total.alias("total")).write.parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return Counted(written_df, observation.get["total"] or 0)


def materialize_counted(df: DataFrame, total: Column | None = None) -> Counted:
    """Like :func:`materialize`, but also compute one aggregate in the same pass."""
    return write_counted(df, _new_intermediate_path(df.sparkSession), total)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it until the scratch scope (or else the application) ends."""
    path = _new_intermediate_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its temporary data.

    Each step's shuffle files are deleted once the step is written, and intermediates at the end,
    so peak disk usage depends on the largest step rather than the sum of all steps.
    """
    path = _new_intermediate_path(spark)
    with scratch_scope(spark), temporary_config(spark, _SHUFFLE_CLEANUP_CONFIG):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediates on exit, so long-running jobs do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def _new_intermediate_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "intermediate")
    scratch_dirs = _scoped_scratch_dirs.get()
    if scratch_dirs is not None:
        scratch_dirs.append(path)
    else:
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{path}/rows"
