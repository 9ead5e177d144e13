"""Vectorised operations on ragged arrays, stored as flat arrays of concatenated segments.

Segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_CHUNK_SIZE = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    for start, end in pairwise(
        find_run_bounds(lengths_to_bounds(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def iter_range_chunks(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`segment_ids` and :func:`concat_ranges` results in chunks of bounded size."""
    for chunk in chunk_by_weight(lengths, _CHUNK_SIZE):
        yield segment_ids(lengths[chunk]) + chunk.start, concat_ranges(
            starts[chunk], lengths[chunk]
        )


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components linked by ``src``-``dst`` edges and return each node's root.

    The root is the smallest node in its component.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of 64-bit integers, wrapping on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def sort_unique_segments(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning new values and bounds. Mutates ``values``."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def compute_set_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute an order-independent 16-byte digest for each set of hashes."""
    mixed = mix64(hashes)
    digest_halves = np.column_stack(
        [segment_sums(mixed, bounds), segment_sums(mix64(mixed), bounds)]
    )
    return to_blobs(digest_halves, np.arange(len(bounds)))


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment as one binary value, so Spark avoids per-element serialization."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        (bounds * row_bytes).astype(np.int32),
        np.ascontiguousarray(values).reshape(-1),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array into values and bounds. It must not contain nulls."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.chunk(0) if blobs.num_chunks == 1 else blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // values.itemsize
