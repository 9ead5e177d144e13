"""Equi-joins that let adaptive query execution (AQE) split skewed partitions.

No table gets a broadcast hint, because all of them grow with the business. Spark broadcasts a
side while its runtime size is below the session threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_KEY_HASH = "_key_hash"
_COPIES_PER_PARTITION = 10_000
_ROWS_PER_SALT = 200
_MAX_BROADCAST_HASHES = 500_000
_FILTER_WORDS = 2**19
_FEWEST_TASK_ROWS = 25_000
_MOST_TASK_ROWS = 400_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, tolerating skewed keys in ``left``.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An input just aggregated by the join key
    violates the first condition, and a downstream aggregation violates the second. Adding the key
    hash to the join keys forces dedicated shuffles without changing the result.
    """
    join_keys = _normalize_join_keys(on)
    hashed_left, hashed_right = (
        side.withColumn(_KEY_HASH, xxhash64(*join_keys)) for side in (left, right)
    )
    return hashed_left.join(hashed_right, [*join_keys, _KEY_HASH], how).drop(_KEY_HASH)


def left_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, tolerating skew. Unmatched rows get nulls."""
    return skew_join(rows, lookup_df, on, "left")


def salted_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Salted :func:`left_join` for lookup values that grow with key frequency, e.g. member lists.

    AQE only sees the small join input, so one task would produce the large output of a hot key.
    Each key is therefore salted in proportion to its row count, and its lookup rows are replicated
    per salt. ``rows`` is scanned more than once and should be materialized.
    """
    max_salts = lit(4 * get_shuffle_partitions(rows))
    salts_per_key = least(F.ceil(F.count("*") / _ROWS_PER_SALT), max_salts).alias(
        "_salts"
    )
    hot_keys = rows.groupBy(key).agg(salts_per_key).filter(col("_salts") > 1)
    num_salts = coalesce("_salts", when(isnull(key), max_salts), lit(1))
    sides = (
        left_join(rows, hot_keys, key).withColumn(
            "_salts", pmod(xxhash64(*rows.columns), num_salts)
        ),
        left_join(lookup_df, hot_keys, key).withColumn(
            "_salts", explode(sequence(lit(0), num_salts - 1))
        ),
    )
    salted, replicated = (
        repartition_for_explode(side, key, "_salts") for side in sides
    )
    return salted.join(replicated, [key, "_salts"], "left").drop("_salts")


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Null keys never match."""
    return _filter_by_keys(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``. Null keys never match."""
    return _filter_by_keys(rows, other, on, "left_anti")


def prefilter_by_key_hash(
    rows: DataFrame, other: DataFrame, count: int, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key exists in ``other``, using null-safe matching.

    Broadcasts the key hashes, so ``rows`` is never shuffled. If ``count``, the row count of
    ``other``, exceeds the broadcast limit, no rows are filtered. In both cases, rows that share a
    key are kept or dropped together.
    """
    if count > _MAX_BROADCAST_HASHES:
        return rows
    hashes = other.select(xxhash64(*on).alias(_KEY_HASH))
    return rows.join(broadcast(hashes), xxhash64(*on) == col(_KEY_HASH), "left_semi")


def bloom_prefilter(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``other`` before an exact join. Matching is null-safe.

    Unlike :func:`prefilter_by_key_hash`, this scales to millions of keys. They are broadcast as a
    Bloom filter with at most 4 MB of bits, where each key sets three bits in one word. The false
    positive rate rises as it fills, to about 10% at 7 million keys. There are no false negatives.
    """
    hash_expr = f"xxhash64(`{key}`)"
    word_index = expr(f"pmod({hash_expr}, {_FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (46, 52, 58)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = [
        word_index == col("_word"),
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0,
    ]
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def repartition_by_row_count(
    rows: DataFrame, count: int | None, *partition_cols: str
) -> DataFrame:
    """Repartition up to ``count`` rows into small partitions. No-op if ``count`` is None.

    A high-cardinality aggregation holds an entire file split or shuffle partition in memory, at
    many times its compressed size. After this call, an aggregation whose grouping keys include
    ``partition_cols`` holds only one small partition per task.
    """
    if count is None:
        return rows
    parallelism = min(get_shuffle_partitions(rows), ceil(count / _FEWEST_TASK_ROWS))
    return rows.repartition(
        max(1, parallelism, ceil(count / _MOST_TASK_ROWS)), *partition_cols
    )


def repartition_for_explode(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread rows across all shuffle partitions before a step that greatly expands the data.

    AQE sizes partitions by their input, so it would coalesce a small input into a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows), *partition_cols)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions for ``rows`` before AQE coalesces them."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), splitting large counts over tasks."""
    count = col(count_col)
    step = lit(_COPIES_PER_PARTITION)
    chunks = rows.withColumn("_from", explode(sequence(lit(0), count - 1, step)))
    chunk_size = least(count - col("_from"), step).cast("int")
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col, "_from", "_copy")
    )


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    # AQE cannot split the right side of a semi or anti join, so deduplicate it first.
    distinct_keys = other.select(*_normalize_join_keys(on)).distinct()
    return skew_join(rows, distinct_keys, on, how).selectExpr(*rows.columns)


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
