"""Running counts, sums and maxima within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from stockweave.operators.joins import get_shuffle_partitions
from stockweave.sources.scratch import materialize_counted

_SLICE, _ENDS_SLICE = "_slice", "_ends_slice"


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define the cumulative sum of ``value`` up to and including the current row."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_count() -> RunningAggregate:
    """Define the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Define the maximum non-null ``value`` up to and including the current row."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``keys`` (over all rows if empty), ordered by ``order_by``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned by
    ``keys`` and ``order_by`` into slices of similar size, so a skewed group spans many slices. Each
    slice is windowed in its own task, then offset by the group's aggregate over preceding slices.

    ``order_by`` should be unique within a group: ties land in one slice in nondeterministic order.
    The slices are materialized once so that both branches of the plan see the same boundaries.
    """
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_aggs = {
        name: agg.aggregate(agg.value).over(running_window)
        for name, agg in columns.items()
    }
    sliced, max_slice_id = materialize_counted(
        df.repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionById(get_shuffle_partitions(df), _SLICE)
        .withColumns(
            {**partial_aggs, _ENDS_SLICE: lead(lit(False), 1, True).over(slice_window)}
        ),
        F.max(_SLICE),
    )
    result = _with_slice_offsets(sliced, keys, columns) if max_slice_id else sliced
    return result.drop(_SLICE, _ENDS_SLICE)


def _with_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Merge in each group's aggregates from preceding slices. The window sees one row per slice."""
    slice_key = struct(_SLICE, *keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(
        [
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in columns.items()
        ]
    )
    offsets = (
        sliced.filter(_ENDS_SLICE)
        .select(slice_key, offset, count("*").over(preceding_window))
        .toDF("_into", "_carry", "_earlier_slices")
        .filter(col("_earlier_slices") > 0)
    )
    # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is at
    # most one row per shuffle partition.
    joined = sliced.join(broadcast(offsets), slice_key == col("_into"), "left")
    totals = {
        name: agg.combine(col("_carry")[name], col(name))
        for name, agg in columns.items()
    }
    return joined.withColumns(totals).drop(*offsets.columns)
