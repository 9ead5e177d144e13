"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The size of the resulting plan depends only on
the capacity, and each piece looks up its slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from stockweave.llm.arrays import lengths_to_bounds
from stockweave.llm.packing_plan import Slot, plan_slots
from stockweave.sources.scratch import materialize


def pack_pieces(
    pieces_df: DataFrame, capacity: int, *, group_rows: int = 200
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are distinguished by ``doc_id`` and ``piece``, nulls first; duplicate rows each get
    their own position. Empty input produces no sequences. Raises ``ValueError`` if a length is null
    or outside 1 to ``capacity``. Other columns, such as the token ids, pass through; existing
    ``sequence_id`` and ``offset`` columns are overwritten.

    To avoid skew, pieces of equal length are ranked in groups of about ``group_rows`` or the square
    root of their count, which spreads a very common length over many tasks.
    """
    length = col("length").cast("long")
    materialized_df = materialize(
        pieces_df.select(length.alias("length"), struct("*").alias("row"))
    )
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        materialized_df.groupBy(length_or_zero).count().collect()
    ):
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    slots = np.array(plan_slots(histogram), np.int64).reshape(-1, len(Slot._fields))
    broadcast_plan = pieces_df.sparkSession.sparkContext.broadcast((slots, histogram))

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence_ids, offsets = _assign_slots(
            *broadcast_plan.value, lengths.to_numpy(), ranks.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets], ["sequence_id", "offset"]
        )

    assigned_df = _with_ranks(materialized_df, histogram, group_rows).withColumn(
        "at", assign_positions("length", "rank")
    )
    row = col("row").withField("sequence_id", col("at.sequence_id"))
    return assigned_df.select(
        row.withField("offset", col("at.offset")).alias("row")
    ).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _with_ranks(
    pieces_df: DataFrame, histogram: np.ndarray, group_rows: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting by hash group to avoid skew."""
    groups_per_length = 1 + np.minimum(
        histogram // group_rows, np.sqrt(histogram).astype(np.int64)
    )
    group_counts = split(lit(",".join(map(str, groups_per_length))), ",").cast(
        "array<long>"
    )
    key_cols = ["row.doc_id", "row.piece"]
    salt = pmod(xxhash64(*key_cols), get(group_counts, col("length").cast("int")))
    salted_df = pieces_df.withColumn("group", salt)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_sizes_df = salted_df.groupBy("length", "group").count()
    group_offsets_df = group_sizes_df.select(
        "length", "group", (running_total - col("count")).alias("first")
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "group").orderBy(*key_cols)
    )
    joined_df = salted_df.join(group_offsets_df, ["length", "group"])
    return joined_df.select(
        "length", "row", (col("first") + rank_in_group - 1).alias("rank")
    )


def _assign_slots(
    slots: np.ndarray, histogram: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset.

    Slots are sorted by length, so pieces fill them in (length, rank) order.
    """
    global_ranks = lengths_to_bounds(histogram)[lengths] + ranks
    slot_starts = lengths_to_bounds(Slot(*slots.T).pieces)
    slot_idx = np.searchsorted(slot_starts, global_ranks, "right") - 1
    slot = Slot(*slots[slot_idx].T)
    sequence_idx, piece_idx = np.divmod(
        global_ranks - slot_starts[slot_idx], slot.per_sequence
    )
    return slot.first_sequence + sequence_idx, slot.offset + piece_idx * lengths
