"""Slotting optimization: assign SKUs to bins to reduce picker travel."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    when,
)

from stockweave.functions.aggregates import first_by
from stockweave.functions.codes import normalize_address
from stockweave.operators.baskets import find_frequent_pairs
from stockweave.operators.components import connected_components
from stockweave.operators.joins import skew_join
from stockweave.operators.matching import match_fifo
from stockweave.operators.running import running_count, with_running_aggregates
from stockweave.plans.demand.reports import build_order_baskets
from stockweave.plans.stock.bins import get_fullest_bins
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize, materialize_counted

# Half-life of the exponential decay applied to pick weights.
HALF_LIFE_DAYS = 90
# Minimum shared order count and Jaccard similarity for two SKUs to form an affinity pair.
MIN_SHARED_ORDERS, MIN_SHARED_PART = 3, 0.15
# A family counts as co-located if at most this many unrelated SKUs lie between its members.
TOLERATED_GAPS = 5


def reslot_skus(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    front_share: float = 0.1,
) -> DataFrame:
    """Reassign SKUs to bins, moving fast movers to the front and grouping co-ordered SKUs.

    Each SKU occupies one slot in its fullest bin. Slots are numbered in address order, matching
    the pick path, and the first ``front_share`` of them form the front zone. A ``family`` is a
    connected component of SKU affinity pairs. The families with the highest recency-weighted
    ``picks`` per member get the front zone. Other scattered families are regrouped near their
    mean slot.

    To limit moves, a SKU is reassigned only if it is in the wrong zone or its family is regrouped.
    SKUs only swap slots, so the number of slots per bin is unchanged. Returns each stocked SKU with
    its current and new slot and bin, and the ``pieces`` to relocate if ``moves`` is true.
    """
    warehouse = Warehouse(spark, source, settings)
    skus, sku_count = materialize_counted(_build_sku_features(warehouse))
    address_order = [normalize_address("from_bin"), "from_bin", "sku"]
    slotted = with_running_aggregates(
        skus, [], address_order, from_slot=running_count()
    )
    family_stats = slotted.groupBy("family").agg(
        avg(col("picks").cast("decimal(24,6)")).alias("family_picks"),
        count("*").alias("members"),
        F.min("from_slot").alias("first_slot"),
        F.max("from_slot").alias("last_slot"),
        (F.sum("from_slot") / count("*")).alias("center"),
    )
    family_order = ["family", "leader", "sku"]
    enriched = skew_join(slotted, family_stats, "family")
    ranked = with_running_aggregates(
        enriched, [], [desc("family_picks"), *family_order], rank=running_count()
    )

    front_size = ceil(sku_count * front_share)
    is_fast_mover = col("rank") <= front_size
    is_in_front = col("from_slot") <= front_size
    is_scattered = (
        col("last_slot") - col("first_slot") >= col("members") + TOLERATED_GAPS
    )
    needs_regrouping = (col("members") > 1) & (
        is_fast_mover | is_scattered | (col("first_slot") <= front_size)
    )
    skus_to_reslot = ranked.filter((is_fast_mover != is_in_front) | needs_regrouping)
    vacated_slots = skus_to_reslot.selectExpr(
        "from_slot AS to_slot", "from_bin AS to_bin", "1 AS qty"
    )
    target_position = (
        when(is_fast_mover, col("rank"))
        .otherwise(front_size + col("center"))
        .alias("aim")
    )
    slot_requests = skus_to_reslot.select(
        target_position, *family_order, lit(1).alias("qty")
    )
    assignments = match_fifo(
        vacated_slots, ["to_slot"], slot_requests, ["aim", *family_order], []
    )
    return ranked.join(
        assignments.select("sku", "to_slot", "to_bin"), "sku", "left"
    ).selectExpr(
        "sku",
        "family",
        "picks",
        "pieces",
        "from_slot",
        "from_bin",
        "coalesce(to_slot, from_slot) AS to_slot",
        "coalesce(to_bin, from_bin) AS to_bin",
        "(to_bin <> from_bin) IS TRUE AS moves",
    )


def _build_sku_features(warehouse: Warehouse) -> DataFrame:
    """Return each stocked SKU with its fullest bin, recency-weighted picks and family."""
    lines = warehouse.dated_lines()
    age_days = greatest(
        datediff(lit(warehouse.settings.run_date), "generated_on"), lit(0)
    )
    # Decimal sums do not depend on row order, which keeps ties between SKUs deterministic.
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(12,6)")
    weighted_picks = lines.groupBy("sku").agg(
        F.sum(weight).cast("double").alias("picks")
    )
    return (
        get_fullest_bins(warehouse.bin_stock().filter(isnotnull("sku")), "sku")
        .join(weighted_picks, "sku", "left")
        .join(_find_sku_families(lines, warehouse.settings.task_rows), "sku", "left")
        .selectExpr(
            "sku",
            "coalesce(family, sku) AS family",
            "coalesce(leader, sku) AS leader",
            "coalesce(picks, 0) AS picks",
            "pieces",
            "bin AS from_bin",
        )
    )


def _find_sku_families(lines: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the ``family`` and ``leader`` of each SKU that is part of an affinity pair.

    ``family`` is the smallest SKU in its connected component. ``leader`` is the most frequently
    ordered among the SKU and its direct neighbors.
    """
    pairs = find_frequent_pairs(build_order_baskets(lines), MIN_SHARED_ORDERS)
    union_count = col("baskets_a") + col("baskets_b") - col("together")
    affinity_pairs = materialize(
        pairs.filter(col("together") >= union_count * MIN_SHARED_PART)
    )
    leaders = (
        affinity_pairs.selectExpr(
            "explode(array(item_a, item_b)) AS sku",
            "if(baskets_a >= baskets_b, item_a, item_b) AS leader",
            "greatest(baskets_a, baskets_b) AS orders",
        )
        .groupBy("sku")
        .agg(first_by("leader", -col("orders"), "leader").alias("leader"))
    )
    components = connected_components(
        affinity_pairs.selectExpr("item_a AS a", "item_b AS b"), rows_per_task
    )
    family_ids = components.groupBy("component").agg(F.min("node").alias("family"))
    families = skew_join(components, family_ids, "component").selectExpr(
        "node AS sku", "family"
    )
    return families.join(leaders, "sku")
