"""Remove every line that is a near-duplicate of an earlier line in the corpus.

This is an exact set-similarity join based on Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008). With each line's words sorted rarest first, two similar lines must
share a word in their short prefixes, so only prefixes are indexed. Within a posting list, the
length and positional filters prune most pairs, a per-line parity bitmap (Sandes et al., 2020)
removes nearly all false positives, and the remaining pairs are verified on the actual words.

One match is enough to drop a line, so the first pass verifies a single candidate per line, which
keeps the work linear for a cluster of near-duplicates. Only lines left unresolved are then compared
with all their candidates. That pass groups lines into blocks to avoid materializing a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stockweave.llm import arrays
from stockweave.llm.corpus import (
    join_doc_details,
    has_word,
    bloom_semi_join,
    bind_once,
    text_or_empty,
    select_versioned_texts,
)
from stockweave.llm.jaccard import JaccardThreshold, encode_frequency_classes
from stockweave.llm.line_crowds import match_within_blocks, to_word_set
from stockweave.llm.postings import (
    PostingLayout,
    InvertedIndexPlan,
    group_by_bucket,
    plan_inverted_index,
    read_blob_keys,
    build_frequency_sketch,
)
from stockweave.llm.word_hashes import hash_words, split_batches
from stockweave.operators.joins import anti_join, skew_join
from stockweave.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_counted,
)

_LINE = ["doc_id", "version", "line"]
_EARLIER = [f"earlier_{name}" for name in _LINE]
_LINE_SCHEMA = "doc_id long, version int, line int"
_PAIR_SCHEMA = (
    f"{_LINE_SCHEMA}, earlier_doc_id long, earlier_version int, earlier_line int"
)
_POSTING = PostingLayout(
    slice=np.uint32,
    size=np.int32,
    position=np.int32,
    role=np.uint8,
    doc_id=np.int64,
    version=np.int32,
    line=np.int32,
    bitmap=np.uint64,
)
# Posting role flags: index side; probe side; sees only one slice of its posting list.
_INDEXED, _PROBING, _SLICED = 1, 2, 4
# Bitmaps have 64 * 2**tier bits. Two lines are compared in the tier of the longer one.
_TIERS = 7


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    *,
    count_column: str = "n_removed_lines",
    slice_size: int = 20_000,
    counter_bits: int = 22,
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add the number removed as ``count_column``.

    A line is removed if its word set (ASCII-lowercased) has a Jaccard similarity of at least
    ``similarity`` with any earlier line, even one that is itself removed. Lines are ordered by
    ``doc_id``, then position.

    All rows are returned. Lines without words are kept, so null and empty texts are unchanged, and
    a text whose lines are all removed becomes empty. Texts and lines are never truncated. Rows with
    the same ``doc_id`` and text count as one document and get the same result. Different texts with
    the same id are ordered by checksum, as are texts with a null id, which sort after all ids below
    2**62. Other columns pass through, but an existing ``count_column`` is overwritten.

    ``slice_size`` limits the postings per word in a task, and word frequencies are tracked in
    ``2**counter_bits`` counters. Neither affects the result.
    """
    texts = select_versioned_texts(docs).withColumn("doc_id", _doc_id_or_surrogate())
    find_unique = partial(
        _find_unique_lines,
        texts,
        JaccardThreshold(similarity),
        slice_size,
        counter_bits,
    )
    joined_df, details_col = join_doc_details(
        docs,
        materialize_with_cleanup(docs.sparkSession, find_unique),
        _doc_id_or_surrogate(),
    )

    line_numbers = coalesce(col(details_col)["lines"], array().cast("array<int>"))
    deduped = bind_once(
        split("text", "\n"), lambda lines: _keep_lines(lines, line_numbers)
    )
    unchanged = struct(col("text"), lit(0).cast("long").alias("removed"))
    has_text = col("text").isNotNull()
    # The explode blocks predicate pushdown, so a downstream filter does not recompute the new text.
    return (
        joined_df.withColumn(
            details_col, explode(array(when(has_text, deduped).otherwise(unchanged)))
        )
        .withColumns(
            {
                "text": col(details_col)["text"],
                count_column: col(details_col)["removed"],
            }
        )
        .drop(details_col)
    )


def _doc_id_or_surrogate() -> Column:
    surrogate_id = 2**62 + shiftrightunsigned(xxhash64(text_or_empty()), 2)
    return coalesce(col("doc_id").cast("long"), surrogate_id)


def _keep_lines(lines: Column, line_numbers: Column) -> Column:
    blank_line_numbers = array_compact(
        transform(lines, lambda line, i: when(~has_word(line), i))
    )
    return bind_once(
        transform(
            sort_array(concat(line_numbers, blank_line_numbers)),
            lambda i: get(lines, i),
        ),
        lambda kept_lines: struct(
            array_join(kept_lines, "\n").alias("text"),
            (size(lines) - size(kept_lines)).cast("long").alias("removed"),
        ),
    )


def _find_unique_lines(
    texts: DataFrame, threshold: JaccardThreshold, slice_size: int, bits: int
) -> DataFrame:
    """Return, per document, the numbers of the ``lines`` that have words and no earlier match."""
    lines_df = materialize(_dedup_word_sets(texts, threshold, bits))
    index_plan = plan_inverted_index(lines_df, "prefix", slice_size)
    emit_postings = partial(_emit_postings, lists=index_plan, threshold=threshold)

    postings_df = lines_df.mapInArrow(
        partial(emit_postings, role=_INDEXED | _PROBING), _POSTING.schema
    )
    candidates_df = _find_candidate_pairs(postings_df, threshold)
    best_candidate = F.min(
        struct(col("earlier_doc_id").isNull().alias("none"), "distance", *_EARLIER)
    )
    candidates_df = materialize(
        candidates_df.groupBy(_LINE).agg(
            *(best_candidate[name].alias(name) for name in _EARLIER)
        )
    )
    matched_df = materialize(
        _verify_candidate_pairs(candidates_df.dropna(), texts, threshold)
    )

    unresolved_df, unresolved_count = materialize_counted(
        anti_join(candidates_df, matched_df, _LINE).select(_LINE)
    )
    if unresolved_count:
        probes_df = materialize(bloom_semi_join(lines_df, unresolved_df, _LINE))
        probe_token_filter = _broadcast(
            texts,
            build_frequency_sketch(probes_df.select("prefix"), read_blob_keys, bits)
            > 0,
        )
        postings_df = probes_df.mapInArrow(
            partial(emit_postings, role=_PROBING), _POSTING.schema
        ).union(
            lines_df.mapInArrow(
                partial(emit_postings, role=_INDEXED, sought=probe_token_filter),
                _POSTING.schema,
            )
        )
        memberships = collect_set(struct("crowd", "probing")).alias("seats")
        memberships_df = materialize(
            _assign_blocks(postings_df, threshold).groupBy(_LINE).agg(memberships)
        )
        members_df = skew_join(
            _fetch_line_texts(texts, memberships_df), memberships_df, _LINE
        )
        members_df = members_df.select(*_LINE, "text", inline("seats"))
        matched_df = matched_df.union(match_within_blocks(members_df, _LINE, threshold))

    unique_df = anti_join(lines_df.select(_LINE), matched_df, _LINE)
    return unique_df.groupBy("doc_id", "version").agg(
        collect_list("line").alias("lines")
    )


def _broadcast(df: DataFrame, table: np.ndarray) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(table)


def _lookup_by_hash(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return table.value[hashes.view(np.int64) & (len(table.value) - 1)]


def _read_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (hash_words(batch["text"]).hashes for batch in split_batches(batches))


def _dedup_word_sets(
    texts: DataFrame, threshold: JaccardThreshold, bits: int
) -> DataFrame:
    """Return the first line for each word set, with its ``size``, ``prefix`` and ``bitmap``."""
    frequency_sketch = _broadcast(
        texts, build_frequency_sketch(texts.select("text"), _read_word_hashes, bits)
    )
    sketches_df = texts.mapInArrow(
        partial(_sketch_lines, rarity=frequency_sketch, threshold=threshold),
        f"digest binary, {_LINE_SCHEMA}, size long, prefix binary, bitmap binary",
    )
    first_line = F.min(struct(*sketches_df.columns[1:])).alias("first")
    return sketches_df.groupBy("digest").agg(first_line).select("first.*")


def _sketch_lines(
    batches: Iterator[pa.RecordBatch], rarity: Broadcast, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashed = hash_words(batch["text"])
        nonblank_lines = np.flatnonzero(np.diff(hashed.line_bounds))
        tokens, bounds = arrays.sort_unique_segments(
            encode_frequency_classes(
                hashed.hashes, _lookup_by_hash(rarity, hashed.hashes)
            ),
            np.append(hashed.line_bounds[nonblank_lines], len(hashed.hashes)),
        )
        sizes = np.diff(bounds)
        # If one extra word puts a set below the threshold, it can only match exact duplicates.
        prefix_lengths = np.where(
            threshold.met(sizes, sizes, sizes + 1), threshold.prefix_length(sizes), 0
        )
        prefixes = tokens[arrays.concat_ranges(bounds[:-1], prefix_lengths)]

        widths = 64 << _select_bitmap_tier(threshold.largest_partner(sizes), threshold)
        bit_bounds = arrays.lengths_to_bounds(widths)
        bit_positions = tokens.view(np.int64) & np.repeat(widths - 1, sizes)
        bit_counts = np.bincount(
            bit_positions + np.repeat(bit_bounds[:-1], sizes), minlength=bit_bounds[-1]
        )

        rows = arrays.segment_ids(hashed.lines_per_text)[nonblank_lines]
        yield pa.record_batch(
            {
                "digest": arrays.compute_set_digests(tokens, bounds),
                "doc_id": batch["doc_id"].take(rows),
                "version": batch["version"].take(rows),
                "line": arrays.concat_ranges(0, hashed.lines_per_text)[
                    nonblank_lines
                ].astype(np.int32),
                "size": sizes,
                "prefix": arrays.to_blobs(
                    prefixes, arrays.lengths_to_bounds(prefix_lengths)
                ),
                "bitmap": arrays.to_blobs(
                    np.packbits(bit_counts.astype("u1") & 1), bit_bounds // 8
                ),
            }
        )


def _select_bitmap_tier(sizes: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    """Return the narrowest bitmap tier that clearly separates unrelated sets from similar ones."""
    required_bits = 6 * (sizes - threshold.least_overlap(sizes, sizes)) + 20
    return np.searchsorted(64 << np.arange(_TIERS - 1), required_bits)


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    lists: InvertedIndexPlan,
    threshold: JaccardThreshold,
    role: int,
    sought: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit postings for each prefix token (filtered by ``sought``) in every tier it may match in."""
    for batch in batches:
        ids = {name: batch[name].to_numpy() for name in _LINE}
        bitmaps, bitmap_bounds = arrays.from_blobs(batch["bitmap"], np.uint64)
        tokens, bounds = arrays.from_blobs(batch["prefix"], np.uint64)
        rows, positions = arrays.segment_ids(np.diff(bounds)), arrays.concat_ranges(
            0, np.diff(bounds)
        )
        if role == _PROBING:
            token_idx, keys = lists.everywhere(tokens)
        else:
            token_idx = (
                np.flatnonzero(_lookup_by_hash(sought, tokens))
                if sought
                else np.arange(len(tokens))
            )
            keys = lists.home(
                tokens[token_idx],
                (ids["doc_id"] * 65_537 + ids["line"])[rows[token_idx]],
            )
        rows, positions = rows[token_idx], positions[token_idx]
        roles = role + _SLICED * (lists.slices(tokens[token_idx]) > 1)
        sizes = batch["size"].to_numpy()[rows]
        min_tiers = _select_bitmap_tier(sizes, threshold)
        max_tiers = np.maximum(
            min_tiers,
            _select_bitmap_tier(threshold.largest_partner(sizes, positions), threshold),
        )

        for tier in range(_TIERS):
            tier_idx = np.flatnonzero((min_tiers <= tier) & (tier <= max_tiers))
            for chunk in arrays.chunk_by_weight(
                np.full(len(tier_idx), 1 << tier), 1 << 20
            ):
                chunk_idx = tier_idx[chunk]
                yield _POSTING.pack(
                    lists.census.bucket(keys[chunk_idx])
                    + np.uint64(tier * lists.census.buckets),
                    slice=keys[chunk_idx] >> np.uint64(33),
                    size=sizes[chunk_idx],
                    position=positions[chunk_idx],
                    role=roles[chunk_idx],
                    bitmap=_fold_bitmaps(
                        bitmaps, bitmap_bounds, rows[chunk_idx], 1 << tier
                    ),
                    **{name: values[rows[chunk_idx]] for name, values in ids.items()},
                )


def _fold_bitmaps(
    bitmaps: np.ndarray, bounds: np.ndarray, rows: np.ndarray, width: int
) -> np.ndarray:
    """XOR-fold the parity bitmaps of ``rows`` down to ``width`` 64-bit words."""
    offsets = bounds[rows, None] + np.arange(width)
    widths = np.diff(bounds)[rows]
    folded = bitmaps[offsets]
    for shift in range(width, widths.max(), width):
        is_wider = widths > shift
        folded[is_wider] ^= bitmaps[offsets[is_wider] + shift]
    return folded


def _find_candidate_pairs(
    postings_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return, per line and posting list, one earlier line that passes all filters, with the Hamming
    ``distance`` of their bitmaps. A line also gets a null candidate for each sliced posting list.
    """

    def search_bucket(bucket: pa.Table) -> pa.Table:
        keys, positions, roles, ids, bitmaps = _unpack_sorted_postings(bucket)
        pairs = [
            *_scan(keys, positions, roles, ids, bitmaps, threshold, stop_early=True)
        ]
        sliced_idx = np.flatnonzero(roles & _SLICED)
        later, earlier, distance = map(
            np.concatenate, zip(*pairs, (sliced_idx, sliced_idx, 0 * sliced_idx))
        )
        columns = [values[later] for values in ids]
        columns += [pa.array(values[earlier], mask=later == earlier) for values in ids]
        return pa.table([*columns, distance], [*_LINE, *_EARLIER, "distance"])

    return group_by_bucket(postings_df).applyInArrow(
        search_bucket, f"{_PAIR_SCHEMA}, distance long"
    )


def _assign_blocks(postings_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign both postings of each pair that passes all filters to the same block (``crowd``).

    The block id is the minimum hash of its indexed lines' ids, so lines that co-occur in many
    posting lists end up in few blocks.
    """

    def assign_bucket_blocks(bucket: pa.Table) -> pa.Table:
        keys, positions, roles, ids, bitmaps = _unpack_sorted_postings(bucket)
        roots = np.arange(len(keys))
        is_paired = np.zeros(len(keys), bool)
        pairs = _scan(keys, positions, roles, ids, bitmaps, threshold, stop_early=False)
        for later, earlier, _ in pairs:
            is_paired[later] = is_paired[earlier] = True
            roots = arrays.merge_components(roots, later, earlier)
        roots = roots[is_paired]
        is_probe = roles[is_paired] & _PROBING > 0
        ids = [values[is_paired] for values in ids]
        id_hashes = reduce(
            lambda acc, values: arrays.mix64(acc + values.astype(np.uint64)), ids, 0
        )
        block_ids = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(block_ids, roots[~is_probe], id_hashes.view(np.int64)[~is_probe])
        return pa.table(
            [*ids, block_ids[roots], is_probe], [*_LINE, "crowd", "probing"]
        )

    schema = f"{_LINE_SCHEMA}, crowd long, probing boolean"
    return group_by_bucket(postings_df).applyInArrow(assign_bucket_blocks, schema)


def _unpack_sorted_postings(
    bucket: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Return a bucket's keys (list slice, size), positions, roles, ids and bitmaps, sorted by key."""
    slices, sizes, positions, roles, *ids, bitmaps = _POSTING.unpack(bucket)
    keys = slices.astype(np.int64) << 32 | sizes
    order = np.argsort(keys)
    ids, bitmaps = [values[order] for values in ids], bitmaps.reshape(len(order), -1)[
        order
    ]
    return keys[order], positions[order], roles[order], ids, bitmaps


def _scan(
    keys: np.ndarray,
    positions: np.ndarray,
    roles: np.ndarray,
    ids: list[np.ndarray],
    bitmaps: np.ndarray,
    threshold: JaccardThreshold,
    stop_early: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scan each probe's size-sorted posting list for candidates, doubling the window each round."""
    sizes = keys & 0xFFFFFFFF
    max_match_sizes = threshold.largest_partner(sizes, positions)
    indexed = np.flatnonzero(roles & _INDEXED)
    probes = np.flatnonzero(roles & _PROBING)
    starts = np.searchsorted(
        keys[indexed], (keys - sizes + threshold.smallest_partner(sizes))[probes]
    )
    ends = np.searchsorted(
        keys[indexed], (keys - sizes + max_match_sizes)[probes], "right"
    )
    has_candidate = np.zeros(len(keys), bool)
    window_size = 8
    while len(probes):
        steps = np.clip(ends - starts, 0, window_size)
        for probe_idx, entry_idx in arrays.iter_range_chunks(starts, steps):
            later = probes[probe_idx]
            earlier = indexed[entry_idx]
            within_size_limit = np.flatnonzero(sizes[later] <= max_match_sizes[earlier])
            later = later[within_size_limit]
            earlier = earlier[within_size_limit]
            distance = np.bitwise_count(bitmaps[later] ^ bitmaps[earlier]).sum(
                axis=1, dtype=np.int64
            )
            candidates = np.flatnonzero(
                distance <= threshold.most_differences(sizes[later], sizes[earlier])
            )
            candidates = candidates[
                _precedes(ids, earlier[candidates], later[candidates])
            ]
            if stop_early:
                candidates = candidates[
                    np.lexsort((distance[candidates], later[candidates]))
                ]
                candidates = candidates[arrays.find_run_bounds(later[candidates])[:-1]]
                has_candidate[later[candidates]] = True
            yield later[candidates], earlier[candidates], distance[candidates]
        is_active = (starts + steps < ends) & ~has_candidate[probes]
        probes = probes[is_active]
        starts = (starts + steps)[is_active]
        ends = ends[is_active]
        window_size = 2 * window_size


def _precedes(ids: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_before = np.zeros(len(left), bool)
    for values in reversed(ids):
        is_before = np.where(
            values[left] == values[right], is_before, values[left] < values[right]
        )
    return is_before


def _fetch_line_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``text`` of each line in ``wanted``, once even if its document is duplicated."""
    lines_df = texts.select("doc_id", "version", posexplode(split("text", "\n")))
    return materialize(
        bloom_semi_join(lines_df.toDF(*_LINE, "text"), wanted, _LINE).distinct()
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    line_texts_df = _fetch_line_texts(
        texts, pairs_df.select(_LINE).union(pairs_df.select(_EARLIER))
    )
    pair_texts_df = skew_join(
        skew_join(pairs_df, line_texts_df, _LINE),
        line_texts_df.toDF(*_EARLIER, "other"),
        _EARLIER,
    )

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        word_sets = (
            (to_word_set(line.as_py()) for line in side) for side in (left, right)
        )
        return pa.array(
            [threshold.met(len(a & b), len(a), len(b)) for a, b in zip(*word_sets)],
            "bool",
        )

    return pair_texts_df.filter(
        is_similar(*(col(name).cast("binary") for name in ("text", "other")))
    ).select(_LINE)
