"""Exact similarity matching within blocks of candidate lines that sketches alone cannot resolve.

The number of candidate pairs is quadratic in the block size, so pairs are never materialized as
rows. Each line is shuffled to its block once, and only lines with an earlier match are returned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from stockweave.llm.jaccard import JaccardThreshold
from stockweave.operators.joins import repartition_for_explode

_RESULTS_PER_BATCH = 10_000


def to_word_set(line: bytes) -> set[bytes]:
    """Return a line's distinct words. On bytes, lowercasing and splitting are ASCII-only."""
    return set(line.lower().split())


def match_within_blocks(
    members_df: DataFrame, key_cols: Sequence[str], threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``key_cols`` of each ``probing`` row whose ``text`` is similar to an earlier row's.

    Each probe row is compared with the non-probe rows of its block (the ``crowd`` column). A task
    keeps those rows in memory for one block at a time and streams the probe rows.
    """
    schema = members_df.select(*key_cols).schema
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        matches = _iter_matches(rows, threshold)
        while chunk := list(islice(matches, _RESULTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sort_cols = ["crowd", "probing", *key_cols]
    partitioned_df = repartition_for_explode(
        members_df.select(*sort_cols, col("text").cast("binary")), "crowd"
    )
    return partitioned_df.sortWithinPartitions(sort_cols).mapInArrow(
        match_partition, schema
    )


def _iter_matches(rows: Iterable[tuple], threshold: JaccardThreshold) -> Iterator[list]:
    for _, block_rows in groupby(rows, itemgetter(0)):
        keys, texts, index = [], [], None
        for _, is_probe, *key, text in block_rows:
            if not is_probe:
                keys.append(key)
                texts.append(text)
                continue
            index = index or _LineDeltaIndex(texts)
            if index.has_match(to_word_set(text), bisect_left(keys, key), threshold):
                yield key


class _LineDeltaIndex:
    """Inverted index of each line's symmetric difference from the block's majority words.

    Lines in a block are similar, so these deltas are small.
    """

    def __init__(self, texts: list[bytes]) -> None:
        word_counts = Counter(word for text in texts for word in to_word_set(text))
        self._usual = {
            word for word, count in word_counts.items() if 2 * count > len(texts)
        }
        self._sizes, self._differences = np.zeros((2, len(texts)), np.int64)
        postings = defaultdict(list)
        for line_idx, words in enumerate(map(to_word_set, texts)):
            delta = words ^ self._usual
            self._sizes[line_idx], self._differences[line_idx] = len(words), len(delta)
            for word in delta:
                postings[word].append(line_idx)
        self._holders = {
            word: np.array(line_indices) for word, line_indices in postings.items()
        }

    def has_match(
        self, words: set[bytes], num_lines: int, threshold: JaccardThreshold
    ) -> bool:
        """Return whether any of the first ``num_lines`` lines is similar enough to ``words``."""
        delta = words ^ self._usual
        distances = self._differences + len(delta)
        for word in delta & self._holders.keys():
            distances[self._holders[word]] -= 2
        max_distances = threshold.most_differences(len(words), self._sizes[:num_lines])
        return bool((distances[:num_lines] <= max_distances).any())
