"""Exact quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from stockweave.operators.joins import skew_join
from stockweave.operators.running import running_sum, with_running_aggregates


def compute_exact_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and each named quantile per group, with linear interpolation.

    Spark's built-in ``percentile`` collects all distinct values of a group in one buffer. This
    ranks them in parallel and keeps only those at the target ranks. Nulls are not allowed.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], _through=running_sum("_copies")
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("_copies").alias("count"))

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value_col)))

    def quantile(probability: float) -> Column:
        rank = (col("count") - 1) * probability
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        skew_join(ranked, group_sizes, keys)
        .groupBy(*keys, "count")
        .agg(
            (F.sum(col(value_col) * col("_copies")) / col("count")).alias("mean"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
