"""Exact frequent-pair mining and set similarity joins over distinct (``basket``, ``item``) rows.

Both operators use prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", 2007; Xiao et al., "Efficient similarity joins for near duplicate detection", 2008): sets
with enough overlap must share an element in their prefixes. Sets are kept in long format or in
small tiles, so no basket or group of identical baskets has to fit in a single task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stockweave.operators.joins import left_join, skew_join, repartition_for_explode
from stockweave.operators.running import running_count, with_running_aggregates
from stockweave.sources.scratch import materialize

TILE_SIZE = 256


def find_frequent_pairs(
    items_df: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``together`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are those of its items.

    Candidate generation skips each item's ``min_support - 1`` largest baskets among those bigger
    than a tile. A frequent pair still co-occurs in its smallest common basket, and only candidates
    are looked up in the skipped baskets. A huge basket thus costs lookups, not a quadratic blowup.
    """
    item_counts_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    members_df = skew_join(
        items_df, item_counts_df.filter(col("baskets") >= min_support), "item"
    )
    members_df = materialize(skew_join(members_df, _sizes(items_df), "basket"))

    oversized_df = members_df.filter(col("size") > tile_size)
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    # Spark applies the row_number limit before the shuffle, so hot items do not cause skew here.
    skipped_df = (
        oversized_df.withColumn("rank", row_number().over(size_desc_window))
        .filter(col("rank") < min_support)
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("sat_out"))
    )
    retained_df = _with_skipped_baskets(
        members_df, skipped_df, "item", "sat_out"
    ).filter(~array_contains("sat_out", col("basket")))
    member = struct("item", "baskets", size("sat_out").alias("absences"))
    pairs_df = _pairs_within_groups(
        _split_into_tiles(retained_df, "basket", member, "size", tile_size)
    )
    candidates_df = (
        pairs_df.selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "a.absences + b.absences AS absences",
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b", "absences")
        .agg(F.count("*").alias("met"))
        .filter(col("met") + col("absences") >= min_support)
    )
    support_df = _add_skipped_basket_counts(candidates_df, skipped_df, oversized_df)
    return support_df.filter(col("together") >= min_support)


def find_similar_baskets(
    items_df: DataFrame,
    min_similarity: Fraction,
    min_size: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs ``basket_a`` < ``basket_b`` with Jaccard ``similarity`` >= the minimum.

    ``shared`` is the intersection size. Baskets with fewer than ``min_size`` items are excluded.
    Identical baskets are deduplicated to one representative for comparison, then expanded again.
    """
    baskets_df = materialize(_assign_representatives(items_df, min_size))
    representatives_df = baskets_df.filter(col("basket") == col("kind")).select(
        "basket", "size", "copies"
    )
    identical_df = representatives_df.filter(col("copies") > 1).selectExpr(
        "basket AS kind_a", "basket AS kind_b", "size AS shared", "size AS combined"
    )
    similar_df = _find_similar_pairs(
        skew_join(items_df, representatives_df.drop("copies"), "basket"), min_similarity
    )
    tiles_df = _split_into_tiles(baskets_df, "kind", col("basket"), "copies", tile_size)
    return _pairs_across_groups(identical_df.unionByName(similar_df), tiles_df).select(
        least("a", "b").alias("basket_a"),
        greatest("a", "b").alias("basket_b"),
        "shared",
        (col("shared") / col("combined")).alias("similarity"),
    )


def _sizes(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("basket").agg(F.count("*").alias("size"))


def _with_skipped_baskets(
    df: DataFrame, skipped_df: DataFrame, item_col: str, output_col: str
) -> DataFrame:
    joined_df = left_join(df, skipped_df.toDF(item_col, output_col), item_col)
    return joined_df.withColumn(output_col, coalesce(output_col, array()))


def _add_skipped_basket_counts(
    pairs_df: DataFrame, skipped_df: DataFrame, oversized_df: DataFrame
) -> DataFrame:
    """Add to each pair's support the baskets skipped for one item that also contain the other."""

    def build_lookup_keys(baskets: Column | str, other_item_col: str) -> Column:
        return transform(
            baskets,
            lambda basket: struct(
                basket.alias("basket"), col(other_item_col).alias("item")
            ),
        )

    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    pairs_df = _with_skipped_baskets(pairs_df, skipped_df, "item_a", "out_a")
    pairs_df = _with_skipped_baskets(pairs_df, skipped_df, "item_b", "out_b")
    lookup_keys = concat(
        build_lookup_keys("out_a", "item_b"),
        build_lookup_keys(array_except("out_b", "out_a"), "item_a"),
    )
    joined_df = left_join(
        pairs_df.select(*pair_cols, "met", inline_outer(lookup_keys)),
        oversized_df.select("basket", "item", lit(True).alias("found")),
        ["basket", "item"],
    )
    return joined_df.groupBy(*pair_cols).agg(
        (F.max("met") + F.count("found")).alias("together")
    )


def _assign_representatives(items_df: DataFrame, min_size: int) -> DataFrame:
    """Map each basket to the lowest identical basket ID (``kind``) and the number of ``copies``.

    Baskets are considered identical if they have the same size and 128-bit hash of their items.
    """
    fingerprint_cols = ["size", "hash_0", "hash_1"]
    baskets_df = (
        items_df.groupBy("basket")
        .agg(
            F.count("*").alias("size"),
            *(bit_xor(xxhash64(lit(n), "item")).alias(f"hash_{n}") for n in range(2)),
        )
        .filter(col("size") >= min_size)
    )
    representatives_df = baskets_df.groupBy(*fingerprint_cols).agg(
        F.min("basket").alias("kind"), F.count("*").alias("copies")
    )
    return skew_join(baskets_df, representatives_df, fingerprint_cols).select(
        "basket", "size", "kind", "copies"
    )


def _find_similar_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the similar pairs among deduplicated baskets, given as (basket, item, size) rows."""
    members_df = materialize(members_df)
    item_counts_df = members_df.groupBy("item").agg(F.count("*").alias("baskets"))
    ranked_df = with_running_aggregates(
        skew_join(members_df, item_counts_df, "item"),
        ["basket"],
        ["baskets", "item"],
        rank=running_count(),
    )

    def meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
        return count * min_ratio.denominator >= total * min_ratio.numerator

    def select_prefix(side: str, min_overlap: Fraction) -> DataFrame:
        """Select each basket's rarest items, while enough remain to reach ``min_overlap``."""
        remaining = col("size") - col("rank") + 1
        return (
            ranked_df.filter(meets_ratio(remaining, min_overlap, col("size")))
            .select("item", "basket", "size", remaining)
            .toDF("item", f"kind_{side}", f"size_{side}", f"rest_{side}")
        )

    def is_similar(overlap: Column) -> Column:
        return meets_ratio(overlap, threshold, col("size_a") + col("size_b") - overlap)

    pair_cols = ["kind_a", "kind_b", "size_a", "size_b"]
    smaller_df = select_prefix("a", 2 * threshold / (1 + threshold))
    larger_df = select_prefix("b", threshold)
    candidates_df = (
        skew_join(larger_df, smaller_df, "item")
        .filter(expr("size_a < size_b OR size_a = size_b AND kind_a < kind_b"))
        .filter(is_similar(least("rest_a", "rest_b")))
        .select(*pair_cols)
        .distinct()
    )
    items_df = members_df.select("basket", "item")
    items_a_df = skew_join(candidates_df, items_df.toDF("kind_a", "item"), "kind_a")
    return (
        skew_join(items_a_df, items_df.toDF("kind_b", "item"), ["kind_b", "item"])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(is_similar(col("shared")))
        .selectExpr(
            "kind_a", "kind_b", "shared", "size_a + size_b - shared AS combined"
        )
    )


def _split_into_tiles(
    df: DataFrame, group_col: str, member: Column, size_col: str, tile_size: int
) -> DataFrame:
    """Hash-partition each group of ``size_col`` rows into arrays of about ``tile_size`` members."""
    num_tiles = ceil(col(size_col) / tile_size)
    return df.groupBy(
        col(group_col).alias("owner"),
        pmod(xxhash64(member), num_tiles).alias("tile"),
        num_tiles.alias("tiles"),
    ).agg(sort_array(collect_list(member)).alias("members"))


def _pairs_within_groups(tiles_df: DataFrame) -> DataFrame:
    """Generate all member pairs ``a`` < ``b`` within each group, one pair of tiles at a time."""
    later_members = F.slice("members", col("place") + 2, size("members"))
    same_tile_df = (
        repartition_for_explode(tiles_df, "owner", "tile")
        .select("members", posexplode("members").alias("place", "a"))
        .select("a", explode(later_members).alias("b"))
    )
    multi_tile_df = tiles_df.filter(col("tiles") > 1)
    replicated_df = multi_tile_df.filter(col("tile") > 0).select(
        "owner",
        col("tile").alias("own_tile"),
        col("members").alias("own"),
        explode(sequence(lit(0), col("tile") - 1)).alias("tile"),
    )
    cross_tile_df = _explode_tile_pairs(
        replicated_df.join(multi_tile_df, ["owner", "tile"])
    )
    return same_tile_df.union(cross_tile_df.select(least("a", "b"), greatest("a", "b")))


def _pairs_across_groups(group_pairs_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Expand each pair of groups into member pairs ``a`` and ``b``, emitting each pair once."""
    tiles_a_df = tiles_df.select("owner", "tile", "members").toDF(
        "kind_a", "own_tile", "own"
    )
    tile_counts_df = tiles_df.selectExpr("owner AS kind_b", "tiles").distinct()
    replicated_df = skew_join(
        skew_join(group_pairs_df, tile_counts_df, "kind_b"), tiles_a_df, "kind_a"
    )
    replicated_df = repartition_for_explode(
        replicated_df, "kind_a", "kind_b", "own_tile"
    ).withColumns(
        {"owner": col("kind_b"), "tile": explode(sequence(lit(0), col("tiles") - 1))}
    )
    pairs_df = _explode_tile_pairs(
        replicated_df.join(tiles_df.drop("tiles"), ["owner", "tile"])
    )
    return pairs_df.filter(expr("kind_a <> kind_b OR a < b"))


def _explode_tile_pairs(tile_pairs_df: DataFrame) -> DataFrame:
    return (
        repartition_for_explode(tile_pairs_df, "owner", "tile", "own_tile")
        .withColumn("a", explode("own"))
        .withColumn("b", explode("members"))
    )
