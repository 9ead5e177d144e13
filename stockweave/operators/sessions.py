"""Sessionization of events by inactivity gap.

Events less than one gap apart always belong to the same session, so they are pre-aggregated to one
row per key and gap-length time bucket. The window that detects session boundaries sees at most one
row per bucket, so its size depends on the time range rather than on a hot key's event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from stockweave.functions.times import floor_time, shift_time
from stockweave.operators.joins import repartition_by_row_count, skew_join


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count: int | None = None,
) -> DataFrame:
    """Return one row per session with its keys, ``started_at``, ``ended_at`` and ``events`` count.

    Inactivity longer than ``gap`` starts a new session; inactivity of exactly ``gap`` does not.
    Pass the approximate number of events as ``count`` to bound the rows per task.
    """
    return (
        _sessionize_time_buckets(events, keys, time_col, gap, count)
        .groupBy(*keys, "started_at")
        .agg(F.max("_last").alias("ended_at"), F.sum("_events").alias("events"))
    )


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add each event's session start as ``started_at``. Keys and ``time_col`` must not be null."""
    session_starts = _sessionize_time_buckets(events, keys, time_col, gap).select(
        *keys, "_slot", "started_at"
    )
    bucketed = events.withColumn("_slot", floor_time(time_col, gap))
    return skew_join(bucketed, session_starts, [*keys, "_slot"]).drop("_slot")


def _sessionize_time_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count: int | None = None,
) -> DataFrame:
    bucketed = events.withColumn("_slot", floor_time(time_col, gap))
    grouped = repartition_by_row_count(bucketed, count, *keys, "_slot").groupBy(
        *keys, "_slot"
    )
    buckets = grouped.agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count("*").alias("_events"),
    )
    buckets = repartition_by_row_count(buckets, count, *keys)
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = col("_first") <= shift_time(lag("_last").over(window), gap)
    return buckets.withColumn(
        "started_at", when(is_same_session, None).otherwise(col("_first"))
    ).withColumn("started_at", F.max("started_at").over(window))
