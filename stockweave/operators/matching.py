"""As-of and FIFO matching, implemented as sorted merges instead of range joins.

A range join compares every left row with every right row of the same key. Sorting the union of
both sides and forward-filling the latest row from each needs only a linear scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, struct, when

from stockweave.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)


def asof_join(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add to each row the latest ``event_time_col`` for its key at or before its ``time_col``.

    ``df`` must be unique on ``keys`` and ``time_col``, with no nulls in those columns.
    """
    event_times = (
        events.select(*keys, col(event_time_col).alias(time_col)).dropna().distinct()
    )
    merged = _union_with_flag(event_times, df, "_is_row")
    latest_time = running_max(when(~col("_is_row"), col(time_col)))
    matched = with_running_aggregates(
        merged, keys, [time_col, "_is_row"], **{event_time_col: latest_time}
    )
    return matched.filter("_is_row").drop("_is_row")


def match_fifo(
    supply: DataFrame,
    supply_order: Sequence[Column | str],
    demand: DataFrame,
    demand_order: Sequence[Column | str],
    keys: Sequence[str],
) -> DataFrame:
    """Allocate supply to demand per key, first in, first out, using each side's sort order.

    Both inputs need ``keys`` and a positive ``qty``; their other column names must not overlap.
    Returns one row per matched supply and demand pair, with the columns of both, the allocated
    ``qty`` and the cumulative quantity previously allocated for the key (``served_before``).
    """
    is_demand = col("_is_demand")
    intervals = with_running_aggregates(
        _union_with_flag(supply, demand, "_is_demand"),
        [*keys, "_is_demand"],
        [*supply_order, *demand_order],
        _end=running_sum("qty"),
    ).withColumn("_start", col("_end") - col("qty"))

    def payload_columns(side: DataFrame) -> list[str]:
        return [name for name in side.columns if name not in (*keys, "qty")]

    # Each row now covers an interval of its key's cumulative quantity. Every overlap begins at an
    # interval start, so checking the latest interval of each side at every start finds them all.
    filled = with_running_aggregates(
        intervals,
        keys,
        ["_start", "_is_demand"],
        _supply=running_max(when(~is_demand, struct("_end", *payload_columns(supply)))),
        _demand=running_max(when(is_demand, struct("_end", *payload_columns(demand)))),
    )
    start = col("_start")
    return filled.filter(
        (col("_supply._end") > start) & (col("_demand._end") > start)
    ).select(
        *keys,
        *(f"_supply.{name}" for name in payload_columns(supply)),
        *(f"_demand.{name}" for name in payload_columns(demand)),
        (least("_supply._end", "_demand._end") - start).alias("qty"),
        start.alias("served_before"),
    )


def _union_with_flag(
    unflagged_df: DataFrame, flagged_df: DataFrame, flag_col: str
) -> DataFrame:
    return unflagged_df.withColumn(flag_col, lit(False)).unionByName(
        flagged_df.withColumn(flag_col, lit(True)), allowMissingColumns=True
    )
