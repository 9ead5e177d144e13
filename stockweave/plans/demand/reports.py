"""Demand reports: order backlog, ABC classification and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    when,
)

from stockweave.functions.aggregates import sum_where
from stockweave.operators.baskets import find_frequent_pairs, find_similar_baskets
from stockweave.operators.joins import left_join
from stockweave.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from stockweave.plans.picking.headers import customers, order_headers
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source

# A SKU qualifies for a class if higher-ranked SKUs total less than this percent of ordered pieces.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def backlog_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up open and overdue order value by state, city and customer, with subtotals.

    ``depth`` is the number of grouping columns that apply to a row. It distinguishes subtotal rows
    from groups whose state, city or customer is null.
    """
    warehouse = Warehouse(spark, source, settings)
    orders = warehouse.open_orders().join(order_headers(warehouse), "order_id", "left")
    rollup_cols = ["state", "city", "customer_id"]
    is_overdue = col("expected_invoice_on") < lit(settings.run_date)
    metrics = {
        "order_count": count("*"),
        "amount": sum_where(lit(True), "amount").cast("decimal(28,2)"),
        "overdue_orders": count_if(is_overdue),
        "overdue_amount": sum_where(is_overdue, "amount").cast("decimal(28,2)"),
    }
    depth = len(rollup_cols) - bit_count(grouping_id())
    return (
        left_join(orders, customers(warehouse), "customer_id")
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("depth", *rollup_cols, *metrics)
    )


def sku_abc_classes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank SKUs by ordered pieces and classify them as fast (A), medium (B) or slow (C) movers."""
    lines = Warehouse(spark, source, settings).ordered_lines()
    ranked = with_running_aggregates(
        lines.groupBy("sku").agg(F.sum("suggested_qty").alias("pieces")),
        [],
        [desc("pieces"), "sku"],
        position=running_count(),
        through=running_sum("pieces"),
    )
    total = col("total")
    preceding_pieces = col("through") - col("pieces")
    abc_class = (
        when(preceding_pieces * 100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_pieces * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("total", ranked.select(F.sum("pieces")).scalar()).select(
        "sku",
        "pieces",
        "position",
        (col("through") / total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def sku_affinity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_orders: int = 3,
) -> DataFrame:
    """Find SKU pairs that share at least ``min_orders`` orders, as candidates for adjacent bins.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = build_order_baskets(
        Warehouse(spark, source, settings).ours("erp_suggestion_lines")
    )
    total_orders = baskets.select(count_distinct("basket").cast("double")).scalar()
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(baskets, min_orders).select(
        col("item_a").alias("sku_a"),
        col("item_b").alias("sku_b"),
        "together",
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("together") * total_orders / support_product).alias("lift"),
    )


def similar_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_similarity: Fraction = Fraction(4, 5),
    min_skus: int = 3,
) -> DataFrame:
    """Find all order pairs with similar SKU sets: possible batch picks, prepacks or duplicates.

    ``similarity`` is the Jaccard similarity of the two SKU sets.
    """
    baskets = build_order_baskets(
        Warehouse(spark, source, settings).ours("erp_suggestion_lines")
    )
    pairs = find_similar_baskets(baskets, min_similarity, min_skus)
    return pairs.toDF("order_a", "order_b", "shared_skus", "similarity")


def build_order_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct SKUs (``item``) of each order (``basket``), ignoring quantities."""
    lines_with_sku = lines.filter(isnotnull("sku"))
    return lines_with_sku.selectExpr("order_id AS basket", "sku AS item").distinct()
