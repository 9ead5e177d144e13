"""SparkSession builder and the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so jobs also work with an externally built session.
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Written row counts arrive as listener events, which must not be dropped on large clusters.
    "spark.scheduler.listenerbus.eventqueue.capacity": "500000",
    # A sync cycle compiles more classes than the default codegen cache holds, and repeats all day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A cycle runs many short jobs, so avoid the overhead of call-site capture and verbose plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stockweave")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def hash_join_config(spark: SparkSession) -> dict[str, str]:
    """Return config that lets AQE prefer a shuffled hash join to a sort-merge join.

    Every build-side partition must fit within the session's advisory partition size, which bounds
    task memory.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size}


@contextmanager
def temporary_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Apply ``config`` within the block, without overriding keys already set on the session."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
