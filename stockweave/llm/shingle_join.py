"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Global shingle counts then identify the shingles each
document shares with others, and documents with too few to reach the threshold are pruned. The
remaining shared shingles, ordered by ascending frequency, are the input to the similarity join in
:mod:`stockweave.llm.set_families`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from stockweave.llm import arrays
from stockweave.llm.corpus import null_safe_id, text_or_empty, unique_column_name
from stockweave.llm.jaccard import (
    JaccardThreshold,
    to_frequency_classes,
    encode_frequency_classes,
)
from stockweave.llm.postings import (
    KeyStats,
    PostingLayout,
    group_by_bucket,
    estimate_key_stats,
)
from stockweave.llm.set_families import SETS_SCHEMA, build_set_table, link_similar_sets
from stockweave.llm.word_hashes import hash_grams, hash_words, split_batches
from stockweave.operators.components import connected_components
from stockweave.operators.joins import left_join
from stockweave.sources.scratch import materialize_with_cleanup, materialize

_DOCUMENT_KEY = ["doc_id", "checksum"]
_OCCURRENCE_LAYOUT = PostingLayout(token=np.uint64, node=np.int64)
_HEAVY_SHINGLE_THRESHOLD = 500
_LINKS_PER_TASK = 200_000
# Ids are taken modulo this prime first, so that ids with a common stride still fill all buckets.
_BUCKET_HASH_PRIME = 15_485_863


def compute_similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    family_size: int = 512,
    slice_size: int = 4_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingles are its distinct n-grams of ``shingle_words`` words (ASCII lowercased); a
    shorter document has a single shingle of all its words. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``similarity``, and ``component_id`` is the
    smallest id in the connected component. Shingles are compared by 57-bit hashes; nothing else is
    approximate, and texts are never truncated.

    A null, empty or blank text has no shingles and no links. Rows with the same id and text are
    deduplicated into one output row. If an id is null or maps to several texts, each text is a
    separate document with its own row and links; a class with only null ids has a null
    ``component_id``. Other columns are ignored.

    ``family_size`` and ``slice_size`` limit the work per task and do not affect the result.
    """
    classes = _compute_classes(docs, shingle_words, similarity, family_size, slice_size)
    return classes.drop("checksum", "is_later")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    family_size: int = 512,
    slice_size: int = 4_000,
) -> DataFrame:
    """Keep one row for the first document in each similarity class, preserving all columns.

    Documents are ordered by id with nulls last, and ties are broken by checksum. Every document
    that has no links in :func:`compute_similarity_classes` is kept exactly once.
    """
    classes = _compute_classes(docs, shingle_words, similarity, family_size, slice_size)
    temp_col = unique_column_name(docs, "mark")
    duplicates = classes.filter("is_later").select(
        struct("doc_id", "checksum").alias(temp_col)
    )
    id_key = null_safe_id(col("doc_id"))
    duplicate_key = col(temp_col)
    is_duplicate = (id_key == null_safe_id(duplicate_key["doc_id"])) & (
        _document_checksum() == duplicate_key["checksum"]
    )
    # The window's partition keys start with the join keys, so the texts are shuffled only once.
    window = Window.partitionBy(id_key, _document_checksum(), isnull("text"))
    row_number = F.row_number().over(
        window.orderBy(to_json(struct("*").dropFields("text")))
    )
    ranked = docs.join(duplicates, is_duplicate, "left_anti").withColumn(
        temp_col, row_number
    )
    return ranked.filter(col(temp_col) == 1).drop(temp_col)


def _document_checksum() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _compute_classes(
    docs: DataFrame, width: int, similarity: float, family_size: int, slice_size: int
) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    columns = col("doc_id").cast("long"), _document_checksum(), text_or_empty()
    texts = docs.select(*columns).toDF("doc_id", "checksum", "text")
    threshold = JaccardThreshold(similarity)

    def compute() -> DataFrame:
        summaries = materialize(_summarize_documents(texts, width))
        ambiguous_ids = materialize(
            summaries.groupBy("doc_id").count().filter(col("count") > 1)
        )
        sets = materialize(
            _with_node_ids(summaries.filter(col("n_shingles") > 0), ambiguous_ids)
            .groupBy("digest", col("n_shingles").alias("size"))
            .agg(
                F.min("node").alias("set_id"),
                count("*").alias("copies"),
                F.min(struct(isnull("doc_id").alias("last"), *_DOCUMENT_KEY)).alias(
                    "first"
                ),
            )
        )
        nodes = _with_node_ids(texts, ambiguous_ids).select("node", "text")
        candidates = materialize(_find_candidate_sets(nodes, sets, width, threshold))
        links = link_similar_sets(candidates, threshold, family_size, slice_size)
        return _label_documents(summaries, sets, links)

    return materialize_with_cleanup(docs.sparkSession, compute)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    lengths = np.diff(words.text_bounds)
    starts = words.text_bounds[:-1] + width * np.arange(len(lengths))
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    padded = np.zeros(len(words.hashes) + width * len(lengths), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = words.hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_grams(padded, range(width))[arrays.concat_ranges(starts, counts)]
    return arrays.sort_unique_segments(shingles, arrays.lengths_to_bounds(counts))


def _summarize_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per document with ``n_shingles`` and the ``digest`` of its shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, bounds = _build_shingle_sets(batch["text"], width)
            summary = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(np.diff(bounds))
            )
            yield summary.append_column(
                "digest", arrays.compute_set_digests(shingles, bounds)
            )

    schema = "doc_id long, checksum long, n_shingles long, digest binary"
    return texts.mapInArrow(compute_digests, schema).distinct()


def _with_node_ids(df: DataFrame, ambiguous_ids: DataFrame) -> DataFrame:
    """Add a ``node`` column: ``doc_id``, or the checksum if the id is null or ambiguous."""
    unique_id = when(col("count").isNull(), col("doc_id"))
    joined = left_join(df, ambiguous_ids, "doc_id")
    return joined.withColumn("node", coalesce(unique_id, "checksum")).drop("count")


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the sets that share enough shingles with the rest of the corpus to possibly match."""

    def read_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _build_shingle_sets(batch["text"], width)[0]
            for batch in split_batches(batches)
        )

    key_stats = estimate_key_stats(texts, read_shingles, _HEAVY_SHINGLE_THRESHOLD)
    occurrences = texts.mapInArrow(
        partial(_emit_shingles, width=width, census=key_stats),
        _OCCURRENCE_LAYOUT.schema,
    )
    shared_shingles = group_by_bucket(occurrences).applyInArrow(
        lambda bucket: _emit_shared_shingles(bucket, key_stats),
        _OCCURRENCE_LAYOUT.schema,
    )
    set_bucket = pmod(pmod("set_id", _BUCKET_HASH_PRIME), key_stats.buckets).cast("int")
    bucketed_sets = sets.select(set_bucket.alias("bucket"), "set_id", "size", "copies")
    return (
        group_by_bucket(bucketed_sets)
        .cogroup(group_by_bucket(shared_shingles))
        .applyInArrow(
            lambda left, right: _assemble_candidate_sets(left, right, threshold),
            SETS_SCHEMA,
        )
    )


def _bucket_for_nodes(nodes: np.ndarray, census: KeyStats) -> np.ndarray:
    return census.bucket((nodes % _BUCKET_HASH_PRIME).astype(np.uint64))


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], width: int, census: KeyStats
) -> Iterator[pa.RecordBatch]:
    """Emit shingle occurrences, bucketed by shingle hash.

    Heavy hitters are already known to be shared, so they are bucketed by node to avoid skew.
    """
    for batch in split_batches(batches):
        shingles, bounds = _build_shingle_sets(batch["text"], width)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(bounds))
        buckets = census.bucket(shingles)
        is_heavy = census.estimate(shingles) > 0
        buckets[is_heavy] = _bucket_for_nodes(nodes[is_heavy], census)
        yield _OCCURRENCE_LAYOUT.pack(buckets, token=shingles, node=nodes)


def _emit_shared_shingles(bucket: pa.Table, census: KeyStats) -> pa.Table:
    """Emit shingles that occur more than once, tagged by frequency class and bucketed by node."""
    shingles, nodes = _OCCURRENCE_LAYOUT.unpack(bucket)
    order = np.argsort(shingles)
    run_bounds = arrays.find_run_bounds(shingles[order])
    distinct = shingles[order[run_bounds[:-1]]]
    lengths = np.diff(run_bounds)
    estimates = census.estimate(distinct)
    counts = np.where(estimates > 0, estimates, lengths)
    shared_idx = np.flatnonzero(counts > 1)
    tokens = encode_frequency_classes(
        distinct[shared_idx], to_frequency_classes(counts[shared_idx])
    )
    token_nodes = nodes[
        order[arrays.concat_ranges(run_bounds[shared_idx], lengths[shared_idx])]
    ]
    tokens = np.repeat(tokens, lengths[shared_idx])
    return pa.table(
        _OCCURRENCE_LAYOUT.pack(
            _bucket_for_nodes(token_nodes, census), token=tokens, node=token_nodes
        )
    )


def _assemble_candidate_sets(
    sets: pa.Table, shared_shingles: pa.Table, threshold: JaccardThreshold
) -> pa.Table:
    tokens, nodes = _OCCURRENCE_LAYOUT.unpack(shared_shingles)
    order = np.argsort(nodes)
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    starts, ends = (
        np.searchsorted(nodes[order], set_ids, side) for side in ("left", "right")
    )
    is_candidate = ends - starts >= threshold.smallest_partner(sizes)
    lengths = (ends - starts)[is_candidate]
    tokens, bounds = arrays.sort_unique_segments(
        tokens[order[arrays.concat_ranges(starts[is_candidate], lengths)]],
        arrays.lengths_to_bounds(lengths),
    )
    return build_set_table(
        sets.drop_columns("bucket").filter(is_candidate), tokens, bounds
    )


def _label_documents(
    documents: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.select(col("set_id").alias("a"), col("tied_to").alias("b"))
    members = connected_components(edges, _LINKS_PER_TASK).withColumnRenamed(
        "node", "set_id"
    )
    representatives = (
        members.join(sets, "set_id")
        .groupBy("component")
        .agg(F.min("first").alias("class_first"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = left_join(
        left_join(members, representatives, "component"), link_counts, "set_id"
    )
    duplicate_sets = left_join(sets, linked_sets, "set_id").filter(
        (col("copies") > 1) | (col("links") > 0)
    )
    representative = coalesce("class_first", "first")
    return left_join(documents, duplicate_sets, "digest").select(
        *_DOCUMENT_KEY,
        "n_shingles",
        coalesce(representative["doc_id"], "doc_id").alias("component_id"),
        (coalesce("copies", lit(1)) - 1 + coalesce("links", lit(0))).alias("n_links"),
        (coalesce(representative["checksum"], "checksum") != col("checksum")).alias(
            "is_later"
        ),
    )
