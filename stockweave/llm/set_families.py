"""Exact Jaccard similarity self-join that shares computation between related sets.

Based on Wang et al., "Leveraging set relations in exact set similarity join" (2017):

- Index-level skipping. Each posting list is split into blocks by set size and sorted by the token's
  position in the set. A block scan stops at the first entry that fails the positional filter.
- Answer-level skipping. Highly similar sets form a cluster (the ``family`` column), stored as one
  leader plus a delta of added and removed tokens per member. Only leaders are intersected; member
  overlaps are derived by applying the deltas to the leader's overlap.

Candidates are pairs of clusters, never of individual sets. A large group of sets so close to one
center that every pair must be similar forms a clique (the ``crowd`` column), whose internal links
need no verification. Cluster and clique assignment affects only performance, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, struct, when

from stockweave.llm import arrays
from stockweave.llm.corpus import bloom_semi_join
from stockweave.llm.jaccard import (
    JaccardThreshold,
    extract_frequency_classes,
    strip_frequency_classes,
)
from stockweave.llm.postings import (
    PostingLayout,
    InvertedIndexPlan,
    group_by_bucket,
    plan_inverted_index,
)
from stockweave.operators.joins import left_join, skew_join
from stockweave.sources.scratch import materialize, materialize_counted

# A set has ``size`` tokens and represents ``copies`` documents. ``tokens`` stores only those shared
# with other sets, rarest first; the omitted unique tokens are treated as sorting before them.
SETS_SCHEMA = (
    "set_id long, size long, copies long, tokens binary, anchor long, commonness double"
)

_POSTING_LAYOUT = PostingLayout(
    slice=np.uint32, size=np.int64, position=np.int64, family=np.int64, indexed=bool
)
_TOKENS_PER_CLUSTER = 1 << 20
_COLUMNS_PER_PRODUCT = 4096


class _TokenSet(NamedTuple):
    set_id: int
    size: int
    copies: int
    crowd: int | None
    tokens: np.ndarray


class _SetCluster(NamedTuple):
    """A cluster of sets, delta-encoded against its leader.

    Member ``holders[i]`` adds (``signs[i]`` is 1) or removes (-1) the token ``changes[i]``.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    leader: np.ndarray
    changes: np.ndarray
    holders: np.ndarray
    signs: np.ndarray

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[len(field) for field in self], *self], dtype=np.int64
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> _SetCluster:
        lengths, values = np.split(np.frombuffer(data, np.int64), [len(cls._fields)])
        return cls(*np.split(values, np.cumsum(lengths)[:-1]))


def build_set_table(sets: pa.Table, tokens: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """Extend a table of ``set_id``, ``size`` and ``copies`` to match ``SETS_SCHEMA``.

    ``anchor`` is the minimum hash in the rarer half of a set, so near-duplicates usually share it.
    ``commonness`` is the mean token frequency class, highest for the least-edited near-duplicate.
    """
    half_lengths = (np.diff(bounds) + 1) // 2
    rare_hashes = strip_frequency_classes(
        tokens[arrays.concat_ranges(bounds[:-1], half_lengths)]
    ).view(np.int64)
    anchors = np.minimum.reduceat(
        rare_hashes, arrays.lengths_to_bounds(half_lengths)[:-1]
    )
    commonness = (
        arrays.segment_sums(extract_frequency_classes(tokens), bounds)
        / sets["size"].to_numpy()
    )
    return (
        sets.append_column("tokens", arrays.to_blobs(tokens, bounds))
        .append_column("anchor", pa.array(anchors))
        .append_column("commonness", pa.array(commonness))
    )


def link_similar_sets(
    sets_df: DataFrame, threshold: JaccardThreshold, family_size: int, slice_size: int
) -> DataFrame:
    """Self-join the materialized ``sets_df``, returning ``set_id``, ``links`` and ``tied_to``.

    Summing ``links`` per set gives the total ``copies`` of all sets similar to it. The ``tied_to``
    edges form a much sparser graph with the same connected components as the similarity graph.
    """
    sets_df = _assign_blocks(sets_df, threshold, family_size)
    sort_cols = ["anchor", "crowd", "size", "set_id"]
    clusters_df = materialize(
        sets_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .mapInArrow(
            partial(_build_clusters, threshold=threshold, family_size=family_size),
            "family long, open boolean, body binary, prefix binary, sizes binary, positions binary",
        )
    )
    index_plan = plan_inverted_index(clusters_df, "prefix", slice_size)
    postings_df = clusters_df.drop("body").mapInArrow(
        partial(_emit_postings, lists=index_plan), _POSTING_LAYOUT.schema
    )
    pairs_df = group_by_bucket(postings_df).applyInArrow(
        lambda bucket: _find_candidate_pairs(bucket, threshold),
        "family long, other long",
    )

    payloads_df = clusters_df.select("family", "body")
    inter_cluster_df = skew_join(pairs_df.distinct(), payloads_df, "family")
    inter_cluster_df = skew_join(
        inter_cluster_df, payloads_df.toDF("other", "other_body"), "other"
    )
    intra_cluster_df = clusters_df.filter("open").select(
        "body", lit(None).cast("binary")
    )
    candidates_df = inter_cluster_df.select("body", "other_body").union(
        intra_cluster_df
    )
    verified_df = candidates_df.mapInArrow(
        partial(_verify_candidate_pairs, threshold=threshold),
        "set_id long, links long, tied_to long",
    )

    cliques_df = sets_df.select("set_id", "copies", "crowd").dropna()
    cliques_df = skew_join(
        cliques_df,
        cliques_df.groupBy("crowd").agg(F.sum("copies").alias("total")),
        "crowd",
    )
    return materialize(
        verified_df.union(cliques_df.selectExpr("set_id", "total - copies", "crowd"))
    )


def _assign_blocks(
    sets_df: DataFrame, threshold: JaccardThreshold, family_size: int
) -> DataFrame:
    """Set ``crowd`` to the center's ID for sets close to the center of a frequent anchor.

    The overlap of two sets is at least the center's size minus the center tokens each is missing.
    A set is close if this lower bound meets the threshold even when the other set is missing just
    as many, which guarantees that any two close sets are similar.
    """
    is_eligible_center = threshold.met(length("tokens") / 8, col("size"), col("size"))
    center_id = F.max(when(is_eligible_center, struct("commonness", "set_id")))[
        "set_id"
    ].alias("set_id")
    frequent_anchors_df, num_frequent = materialize_counted(
        sets_df.groupBy("anchor")
        .agg(center_id, F.count("*").alias("sets"))
        .filter(f"sets > {family_size}")
    )
    if not num_frequent:
        return sets_df.withColumn("crowd", lit(None).cast("long"))

    @arrow_udf("long")
    def overlap_lower_bound(token_blobs: pa.Array, center_blobs: pa.Array) -> pa.Array:
        overlaps = np.zeros(len(token_blobs), np.int64)
        for row in np.flatnonzero(center_blobs.is_valid()):
            tokens, center = (
                np.frombuffer(blobs[row].as_py(), np.int64)
                for blobs in (token_blobs, center_blobs)
            )
            overlaps[row] = 2 * len(
                np.intersect1d(tokens, center, assume_unique=True)
            ) - len(center)
        return pa.array(overlaps)

    centers_df = bloom_semi_join(sets_df, frequent_anchors_df, ["set_id"]).select(
        "anchor", "set_id", "tokens"
    )
    joined_df = left_join(
        sets_df, materialize(centers_df.toDF("anchor", "crowd", "center")), "anchor"
    )
    is_close = threshold.met(
        overlap_lower_bound("tokens", "center"), col("size"), col("size")
    )
    return materialize(
        joined_df.withColumn("crowd", when(is_close, col("crowd"))).drop("center")
    )


def _build_clusters(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold, family_size: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted sets into clusters.

    All clusters in a clique share the clique's ID, so they are never compared with each other.
    """
    for batch in batches:
        tokens, bounds = arrays.from_blobs(batch["tokens"], np.uint64)
        columns = (
            batch[name].to_pylist() for name in ("set_id", "size", "copies", "crowd")
        )
        sets = list(map(_TokenSet, *columns, np.split(tokens, bounds[1:-1])))
        weights = np.maximum(np.diff(bounds), -(-_TOKENS_PER_CLUSTER // family_size))
        run_bounds = arrays.find_run_bounds(
            batch["anchor"].to_numpy(), np.array(batch["crowd"].is_null())
        )
        yield pa.RecordBatch.from_pylist(
            [
                _build_cluster_row(sets[start:end][chunk], threshold)
                for start, end in pairwise(run_bounds)
                for chunk in arrays.chunk_by_weight(
                    weights[start:end], _TOKENS_PER_CLUSTER
                )
            ]
        )


def _build_cluster_row(
    members: list[_TokenSet], threshold: JaccardThreshold
) -> dict[str, int | bytes]:
    """Encode a cluster as a row, using its most representative member as the leader.

    The row also stores the minimum position of each prefix token per set size.
    """
    set_ids, sizes, copies = np.array([member[:3] for member in members]).T
    lengths = np.array([len(member.tokens) for member in members])
    tokens = np.concatenate([member.tokens for member in members]).view(np.int64)
    member_indices = arrays.segment_ids(lengths)

    vocabulary, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    leader_index = np.bincount(
        member_indices, 2 * token_counts[token_ids] - len(members)
    ).argmax()
    leader_token_ids = np.sort(token_ids[member_indices == leader_index])
    is_added = ~np.isin(token_ids, leader_token_ids)
    is_missing = np.ones((len(members), len(leader_token_ids)), bool)
    is_missing[
        member_indices[~is_added],
        np.searchsorted(leader_token_ids, token_ids[~is_added]),
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    cluster = _SetCluster(
        set_ids,
        sizes,
        copies,
        leader=vocabulary[leader_token_ids],
        changes=np.append(tokens[is_added], vocabulary[leader_token_ids[missing_cols]]),
        holders=np.append(member_indices[is_added], missing_rows),
        signs=np.repeat([1, -1], [is_added.sum(), len(missing_rows)]),
    )

    positions = arrays.concat_ranges(sizes - lengths, lengths)
    in_prefix = positions < threshold.prefix_length(sizes)[member_indices]
    entries = np.stack([positions, sizes[member_indices], tokens])[:, in_prefix]
    positions, sizes, prefix = entries[:, _dedup_positions(*entries)]
    clique_id = members[0].crowd
    return {
        "family": members[0].set_id if clique_id is None else clique_id,
        # Whether the members still need to be compared with each other.
        "open": clique_id is None and len(members) > 1,
        "body": cluster.to_bytes(),
        "prefix": prefix.tobytes(),
        "sizes": sizes.tobytes(),
        "positions": positions.tobytes(),
    }


def _dedup_positions(positions: np.ndarray, *key_columns: np.ndarray) -> np.ndarray:
    """Return the index of the entry with the lowest position for each distinct key."""
    order = np.lexsort((positions, *key_columns))
    return order[
        arrays.find_run_bounds(*(column[order] for column in key_columns))[:-1]
    ]


def _emit_postings(
    batches: Iterator[pa.RecordBatch], lists: InvertedIndexPlan
) -> Iterator[pa.RecordBatch]:
    """Emit postings so each prefix token probes every slice of its list but is indexed in one."""
    for batch in batches:
        tokens, bounds = arrays.from_blobs(batch["prefix"], np.uint64)
        sizes, positions = (
            arrays.from_blobs(batch[name], np.int64)[0]
            for name in ("sizes", "positions")
        )
        cluster_ids = np.repeat(batch["family"].to_numpy(), np.diff(bounds))
        unique_indices = _dedup_positions(positions, tokens, sizes, cluster_ids)
        token_indices, slice_keys = lists.everywhere(tokens[unique_indices])
        token_indices = unique_indices[token_indices]
        yield _POSTING_LAYOUT.pack(
            lists.census.bucket(slice_keys),
            slice=slice_keys >> np.uint64(33),
            size=sizes[token_indices],
            position=positions[token_indices],
            family=cluster_ids[token_indices],
            indexed=slice_keys == lists.home(tokens, cluster_ids)[token_indices],
        )


def _find_candidate_pairs(bucket: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return the cluster pairs in this bucket that pass the length and positional filters."""
    slices, sizes, positions, cluster_ids, is_indexed = fields = _POSTING_LAYOUT.unpack(
        bucket
    )
    unique_indices = _dedup_positions(positions, slices, sizes, cluster_ids, is_indexed)
    slices, sizes, positions, cluster_ids, is_indexed = (
        field[unique_indices] for field in fields
    )
    cluster_ids, cluster_codes = np.unique(cluster_ids, return_inverse=True)
    list_keys = slices.astype(np.int64) << 32
    index = np.flatnonzero(is_indexed)
    index = index[np.lexsort((positions[index], (list_keys + sizes)[index]))]
    block_bounds = arrays.find_run_bounds((list_keys + sizes)[index])
    block_heads = index[block_bounds[:-1]]
    position_keys = arrays.segment_ids(np.diff(block_bounds)) << 32 | positions[index]

    min_sizes = threshold.smallest_partner(sizes)
    max_sizes = np.minimum(sizes, threshold.largest_partner(sizes, positions))
    start_block = np.searchsorted(
        (list_keys + sizes)[block_heads], list_keys + min_sizes
    )
    end_block = np.searchsorted(
        (list_keys + sizes)[block_heads], list_keys + max_sizes, "right"
    )
    candidates = np.zeros(0, np.int64)
    for probes, blocks in arrays.iter_range_chunks(
        start_block, np.maximum(end_block - start_block, 0)
    ):
        block_sizes = sizes[block_heads[blocks]]
        max_positions = block_sizes - threshold.least_overlap(
            sizes[probes], block_sizes
        )
        scan_ends = np.searchsorted(
            position_keys, (blocks << 32) + max_positions, "right"
        )
        for scans, entries in arrays.iter_range_chunks(
            block_bounds[blocks], scan_ends - block_bounds[blocks]
        ):
            left = cluster_codes[probes[scans]]
            right = cluster_codes[index[entries]]
            pairs = np.minimum(left, right) << 32 | np.maximum(left, right)
            candidates = np.union1d(candidates, pairs[left != right])
    return pa.table(
        {
            "family": cluster_ids[candidates >> 32],
            "other": cluster_ids[candidates & 0xFFFFFFFF],
        }
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for left_payload, right_payload in zip(batch["body"], batch["other_body"]):
            left = _SetCluster.from_bytes(left_payload.as_py())
            right = (
                _SetCluster.from_bytes(right_payload.as_py())
                if right_payload.is_valid
                else left
            )
            adjacency = threshold.met(
                _compute_overlaps(left, right), left.sizes[:, None], right.sizes
            )
            if right is left:
                np.fill_diagonal(adjacency, False)
            row_roots, column_roots = _find_component_roots(adjacency)
            # Within a single cluster, the rows already cover every link, so avoid double counting.
            sides = (
                (left, adjacency @ right.copies, row_roots),
                (right, left.copies @ adjacency * (right is not left), column_roots),
            )
            for cluster, link_counts, roots in sides:
                has_match = roots >= 0
                results.append(
                    (
                        cluster.set_ids[has_match],
                        link_counts[has_match],
                        left.set_ids[roots[has_match]],
                    )
                )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*results))], ["set_id", "links", "tied_to"]
        )


def _compute_overlaps(cluster: _SetCluster, other: _SetCluster) -> np.ndarray:
    """Return the matrix of intersection sizes between members of ``cluster`` and ``other``."""

    def sum_deltas(side: _SetCluster, tokens: np.ndarray) -> np.ndarray:
        deltas = side.signs * np.isin(side.changes, tokens)
        return np.bincount(side.holders, deltas, len(side.sizes)).astype(np.int64)

    def build_delta_matrix(side: _SetCluster, tokens: np.ndarray) -> np.ndarray:
        mask = np.isin(side.changes, tokens)
        signs = np.zeros((len(side.sizes), len(tokens)), np.float32)
        columns = np.searchsorted(tokens, side.changes[mask])
        signs[side.holders[mask], columns] = side.signs[mask]
        return signs

    base_overlap = len(np.intersect1d(cluster.leader, other.leader, assume_unique=True))
    leader_overlaps = base_overlap + sum_deltas(other, cluster.leader)
    overlaps = leader_overlaps + sum_deltas(cluster, other.leader)[:, None]
    shared_changes = np.intersect1d(cluster.changes, other.changes)
    for start in range(0, len(shared_changes), _COLUMNS_PER_PRODUCT):
        tokens = shared_changes[start : start + _COLUMNS_PER_PRODUCT]
        overlaps += (
            build_delta_matrix(cluster, tokens) @ build_delta_matrix(other, tokens).T
        ).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the first row in its connected component; -1 if isolated."""
    row_roots, column_roots = (np.full(count, -1) for count in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)).tolist():
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
