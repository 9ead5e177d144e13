"""Distributed inverted index utilities.

A posting is only a few numbers, and a corpus has roughly one posting per word. Spark's per-row
overhead would exceed the payload, so each batch's postings are packed into one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from stockweave.llm.arrays import (
    from_blobs,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_bounds,
    to_blobs,
)
from stockweave.llm.jaccard import to_frequency_classes
from stockweave.operators.joins import get_shuffle_partitions
from stockweave.sources.scratch import materialize_counted

# Maps a partition's record batches to arrays of 64-bit hashes.
KeyReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

_POSTINGS_PER_BUCKET = 1_500_000
_SAMPLING_STRIDE = 127
_MAX_HEAVY_KEYS = 1 << 19
_COUNTERS_PER_BUCKET = 1 << 12


class PostingLayout:
    """Field names and NumPy dtypes used to serialize one type of posting."""

    def __init__(self, **dtypes: type) -> None:
        self._types = dtypes
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Serialize postings into one row per bucket, with one binary column per field."""
        bucket_ids = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(bucket_ids, kind="stable")
        bounds = find_run_bounds(bucket_ids[order])
        columns = {
            name: to_blobs(fields[name].astype(dtype, copy=False)[order], bounds)
            for name, dtype in self._types.items()
        }
        return pa.record_batch(
            {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **columns}
        )

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Deserialize the postings in ``table`` into one flat array per field."""
        return [
            from_blobs(table[name], dtype)[0] for name, dtype in self._types.items()
        ]


def group_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Group rows by ``bucket``, assigning buckets to partitions round-robin."""
    return packed_df.repartitionById(
        get_shuffle_partitions(packed_df), "bucket"
    ).groupBy("bucket")


@dataclass(frozen=True)
class KeyStats:
    """Bucket count and approximate heavy-hitter frequencies for a collection of keys.

    The statistics are sampled. They only affect the partitioning and ordering of work.
    """

    buckets: int
    heavy: Broadcast

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is not a heavy hitter."""
        heavy_keys, counts = self.heavy.value
        if not len(heavy_keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(heavy_keys, keys), len(heavy_keys) - 1)
        return np.where(heavy_keys[indices] == keys, counts[indices], 0)

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each key."""
        return keys % np.uint64(self.buckets)


def estimate_key_stats(
    df: DataFrame, read_keys: KeyReader, min_heavy_count: int
) -> KeyStats:
    """Sample the keys to find heavy hitters with at least ``min_heavy_count`` occurrences.

    The cutoff grows with the input so that at most 2**19 keys qualify, bounding the broadcast size.
    """
    stride = max(1, min(_SAMPLING_STRIDE, min_heavy_count // 4))

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in read_keys(batches):
            draws = np.random.default_rng(keys.sum()).integers(
                stride, size=len(keys), dtype="u1"
            )
            yield pa.record_batch({"key": keys[draws == 0].view(np.int64)})

    sampled_df, sample_size = materialize_counted(
        df.mapInArrow(sample_keys, "key long")
    )
    cutoff = max(min_heavy_count / stride, sample_size / _MAX_HEAVY_KEYS)
    heavy_hitters = (
        sampled_df.groupBy("key").count().filter(col("count") >= cutoff).toArrow()
    )
    keys = heavy_hitters["key"].to_numpy().view(np.uint64)
    counts = heavy_hitters["count"].to_numpy() * stride
    order = np.argsort(keys)
    num_partitions = get_shuffle_partitions(df)
    return KeyStats(
        buckets=num_partitions
        * (1 + sample_size * stride // (num_partitions * _POSTINGS_PER_BUCKET)),
        heavy=df.sparkSession.sparkContext.broadcast((keys[order], counts[order])),
    )


@dataclass(frozen=True)
class InvertedIndexPlan:
    """Partitioning plan for an inverted index. Long posting lists are salted into slices."""

    census: KeyStats
    slice_size: int

    def slices(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of slices in each token's posting list."""
        return 1 + self.census.estimate(tokens) // self.slice_size

    def home(self, tokens: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        """Return the salted key of the single slice that indexes each (token, record) pair."""
        return mix64(
            mix64(tokens) + mix64(record_ids) % self.slices(tokens).astype(np.uint64)
        )

    def everywhere(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each token to all of its slices, returning token indices and salted keys."""
        counts = self.slices(tokens)
        token_indices = segment_ids(counts)
        return token_indices, mix64(
            mix64(tokens)[token_indices] + concat_ranges(0, counts).astype(np.uint64)
        )


def plan_inverted_index(
    df: DataFrame, tokens_col: str, slice_size: int
) -> InvertedIndexPlan:
    """Plan the inverted index for a binary column of 64-bit tokens."""
    return InvertedIndexPlan(
        estimate_key_stats(df.select(tokens_col), read_blob_keys, slice_size),
        slice_size,
    )


def read_blob_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode the 64-bit keys from batches with a single binary column."""
    return (from_blobs(batch[0], np.uint64)[0] for batch in batches)


def build_frequency_sketch(
    df: DataFrame, read_keys: KeyReader, bits: int
) -> np.ndarray:
    """Count all keys in ``2**bits`` counters. Keys with the same low bits share a counter.

    Returns one byte per counter: its frequency class, or 0 if no key maps to it.
    """
    num_counters = 1 << bits
    layout = PostingLayout(counter=np.uint32, count=np.uint32)
    bucket_size = min(num_counters, _COUNTERS_PER_BUCKET)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for keys in read_keys(batches):
            np.add.at(counts, keys.view(np.int64) & (num_counters - 1), np.uint32(1))
        nonzero = np.flatnonzero(counts > 0)
        yield layout.pack(
            nonzero // bucket_size, counter=nonzero, count=counts[nonzero]
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_counters, np.int64)
        seen_buckets = np.zeros(0, np.int32)
        for batch in batches:
            counters, counts = layout.unpack(batch)
            np.add.at(totals, counters, counts.astype(np.int64))
            seen_buckets = np.union1d(seen_buckets, batch["bucket"])
        classes = to_frequency_classes(
            1 + totals.reshape(-1, bucket_size)[seen_buckets]
        )
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "classes": to_blobs(classes, np.arange(len(seen_buckets) + 1)),
            }
        )

    partial_counts_df = df.mapInArrow(count_keys, layout.schema).repartition("bucket")
    merged = partial_counts_df.mapInArrow(
        merge_counts, "bucket int, classes binary"
    ).toArrow()
    sketch = np.zeros((num_counters // bucket_size, bucket_size), np.uint8)
    classes, _ = from_blobs(merged["classes"], np.uint8)
    sketch[merged["bucket"].to_numpy()] = classes.reshape(-1, bucket_size)
    return sketch.ravel()
