"""Distributed top-N ranking for large N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, least, lit, rand, sequence

from stockweave.operators.running import running_sum, with_running_aggregates

# The cutoff is estimated from a 1-in-_PROBE_STEP sample. As a safety margin, it is taken
# _SPARE_PROBES sampled rows beyond twice its expected rank.
_PROBE_STEP, _SPARE_PROBES = 1_000, 30


def top_n_rows(
    df: DataFrame, key: str, limit: int, then_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the exact top ``limit`` rows by ``key``, duplicates included, with their ``position``.

    ``orderBy().limit()`` sends ``limit`` rows from every partition to a single task, which is most
    of the table for a large limit and many partitions. Instead, a cutoff filter that can be pushed
    down to the scan keeps about twice the limit, and those rows are ranked in parallel.
    """
    row_counts = _filter_top_n_candidates(df, key, limit).groupBy(*df.columns).count()
    ranked = with_running_aggregates(
        row_counts, [], [desc(key), *then_by], _last=running_sum("count")
    )
    first_position = col("_last") - col("count") + 1
    positions = explode(sequence(first_position, least("_last", lit(limit))))
    return ranked.filter(first_position <= limit).select(
        positions.alias("position"), *df.columns
    )


def _filter_top_n_candidates(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return rows at or above a sampled cutoff, or all rows if fewer than ``limit`` qualify."""
    sample = df.select(key).filter(rand(seed=0) < 1 / _PROBE_STEP)
    cutoff_offset = 2 * limit // _PROBE_STEP + _SPARE_PROBES
    cutoff = sample.orderBy(desc(key)).offset(cutoff_offset).first()
    if cutoff is None:
        return df
    candidates = df.filter(col(key) >= cutoff[key])
    return candidates if candidates.count() >= limit else df
