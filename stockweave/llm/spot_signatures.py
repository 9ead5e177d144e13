"""Near-duplicate detection with signatures that capture prose and skip menus and lists.

Based on Theobald et al., "SpotSigs" (2008). Each stop word anchors a chain of the content words
that follow it, and the set of those chains is the document's fingerprint. Sets are partitioned by
length, since only sets in the same or adjacent partitions can match. Uses only built-in Spark
functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    lower,
    md5,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stockweave.llm.corpus import bind_once, text_or_empty
from stockweave.llm.jaccard import JaccardThreshold
from stockweave.operators.joins import anti_join, semi_join, left_join, skew_join
from stockweave.sources.scratch import materialize_with_cleanup, materialize

# Articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the a an of and or to in on at by for from with as that this it is are was were be has have
    der die das den dem des ein eine und zu von mit im auf für als ist sind nicht sich
    le la les un une du de et à au en dans par pour sur avec que qui est pas
    el los las una del al y con por para se su lo no es
    """.split())


class SpotSignatureConfig(NamedTuple):
    """Chain settings: take every ``distance``-th content word after an anchor, up to
    ``chain_length`` words.
    """

    anchors: Sequence[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1


def spot_signatures(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct 64-bit hashes of all chains in ``text``.

    Case and punctuation are ignored, and the start of the text is also an anchor. If no stop word
    yields a chain, every content word is used as an anchor. A text without content words has its
    own hash as its only signature. Null is treated as empty.
    """
    text = coalesce(text, lit(""))

    def hash_chain(anchor: Column, content_words: Column, offset: Column) -> Column:
        steps = range(1, config.chain_length + 1)
        chain_words = [
            get(content_words, offset + (step * config.distance - 1)) for step in steps
        ]
        return when(chain_words[0].isNotNull(), xxhash64(anchor, *chain_words))

    def hash_all_chains(tokens: Column, content_words: Column) -> Column:
        anchor_positions = transform(
            tokens, lambda word, pos: when(word.isin(*config.anchors), pos)
        )
        # The n-th anchor (zero-based) is preceded by n anchors and pos - n content words.
        anchored_chains = transform(
            array_compact(anchor_positions),
            lambda pos, n: hash_chain(get(tokens, pos), content_words, pos - n),
        )
        fallback_chains = transform(
            content_words, lambda word, pos: hash_chain(word, content_words, pos + 1)
        )
        chains = bind_once(
            array_compact(anchored_chains),
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
                array_compact(fallback_chains)
            ),
        )
        start_chain = coalesce(
            hash_chain(lit(""), content_words, lit(0)), xxhash64(text)
        )
        return sort_array(array_distinct(concat(array(start_chain), chains)))

    def build_signatures(tokens: Column) -> Column:
        content_words = F.filter(tokens, lambda word: ~word.isin(*config.anchors))
        return bind_once(content_words, lambda words: hash_all_chains(tokens, words))

    return bind_once(
        array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), ""), build_signatures
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Format an array of signatures as a space-separated hexadecimal string."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(size: Column, similarity: float) -> Column:
    """Return the length partition for a set of the given ``size``.

    Partitions widen geometrically, so sets two or more partitions apart cannot reach
    ``similarity``.
    """
    return floor(F.log(size) / (1e-9 - log(similarity)))


def jaccard_similarity(
    signatures: Column, other: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets.

    Short-circuits to 0 if their length partitions rule out reaching ``min_similarity``.
    """
    sizes = F.size(signatures), F.size(other)
    jaccard = bind_once(
        F.size(array_intersect(signatures, other)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    if not min_similarity:
        return jaccard
    partition_gap = F.abs(
        length_partition(sizes[0], min_similarity)
        - length_partition(sizes[1], min_similarity)
    )
    return when(partition_gap <= 1, jaccard).otherwise(0.0)


def find_originals(
    docs: DataFrame,
    similarity: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures`` and ``original_id`` for each row.

    ``original_id`` is the smallest id, including the row's own, whose signatures have a Jaccard
    similarity of at least ``similarity`` with the row's. There are no false negatives.

    Null and empty texts are duplicates of each other, as are repeated rows. A row with a null id is
    never chosen as an original. Texts are never truncated, and other columns are ignored.
    """

    def compute() -> DataFrame:
        signatures = spot_signatures(text_or_empty(), config).alias("signatures")
        fingerprints = materialize(
            docs.select("doc_id", signatures).withColumns(
                {
                    "set": unhex(md5(signatures_to_hex(col("signatures")))),
                    "size": F.size("signatures").cast("long"),
                }
            )
        )
        sets = materialize(
            fingerprints.groupBy("set", "size").agg(
                F.min("doc_id").alias("doc_id"), first("signatures").alias("signatures")
            )
        )
        matched = left_join(sets, _find_earliest_matches(sets, similarity), "set")
        originals = matched.select("set", least("doc_id", "match").alias("original_id"))
        return left_join(fingerprints, originals, "set").select(
            "doc_id", col("size").alias("n_signatures"), "original_id"
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _find_earliest_matches(sets: DataFrame, similarity: float) -> DataFrame:
    """Return the smallest earlier ``doc_id`` that matches each set, if there is one.

    The earliest candidate is verified first, which resolves large duplicate clusters in linear
    time. Only sets whose first candidate fails are joined against the full index.
    """
    threshold = JaccardThreshold(similarity)
    join_keys = ["signature", "partition"]
    postings = materialize(_select_prefix_signatures(sets, similarity))
    index = postings.select(
        *join_keys, struct("doc_id", "set", "size", "position").alias("other")
    )
    index = index.filter(col("other.doc_id").isNotNull())
    probe_partitions = explode(sequence(col("partition") - 1, col("partition") + 1))
    probes = postings.withColumn("partition", probe_partitions)
    is_earlier = col("doc_id").isNull() | (col("other.doc_id") < col("doc_id"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("set", "other.set", "other.doc_id").toDF(
            "set", "other", "match"
        )
        set_signatures = sets.select("set", "signatures")
        joined = skew_join(
            skew_join(pairs.distinct(), set_signatures, "set"),
            set_signatures.toDF("other", "others"),
            "other",
        )
        is_similar = (
            jaccard_similarity(col("signatures"), col("others"), similarity)
            >= similarity
        )
        return joined.filter(is_similar).select("set", "match")

    earliest_postings = index.groupBy(join_keys).agg(F.min("other").alias("other"))
    first_candidates = skew_join(probes, earliest_postings, join_keys).filter(
        is_earlier
    )
    first_candidates = materialize(
        first_candidates.groupBy("set").agg(F.min("other").alias("other"))
    )
    first_matches = materialize(verify_pairs(first_candidates))

    unmatched_probes = semi_join(
        probes, anti_join(first_candidates, first_matches, "set"), "set"
    )
    max_overlap = least(
        col("size") - col("position"), col("other.size") - col("other.position")
    )
    can_match = threshold.met(max_overlap, col("size"), col("other.size"))
    fallback_matches = verify_pairs(
        skew_join(unmatched_probes, index, join_keys).filter(is_earlier & can_match)
    )
    return (
        first_matches.union(fallback_matches)
        .groupBy("set")
        .agg(F.min("match").alias("match"))
    )


def _select_prefix_signatures(sets: DataFrame, similarity: float) -> DataFrame:
    """Apply prefix filtering to each set's shared signatures, ordered by ascending frequency.

    The prefix ends where the remaining signatures alone could no longer reach ``similarity``.
    """
    postings = sets.select(
        "doc_id", "set", "size", explode("signatures").alias("signature")
    )
    shared_counts = postings.groupBy("signature").count().filter(col("count") > 1)
    sorted_signatures = sort_array(collect_list(struct("count", "signature")))[
        "signature"
    ]
    grouped = skew_join(postings, shared_counts, "signature").groupBy(
        "doc_id", "set", "size"
    )
    position = col("size") - F.size("shared") + col("rank")
    return (
        grouped.agg(sorted_signatures.alias("shared"))
        .select("*", posexplode("shared").alias("rank", "signature"))
        .withColumns(
            {
                "position": position,
                "partition": length_partition(col("size"), similarity),
            }
        )
        .filter((col("size") - col("position")) / col("size") >= similarity)
        .drop("shared", "rank")
    )
