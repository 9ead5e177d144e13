"""Comparison of picking outcomes across allocation rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, least, lit

from stockweave.operators.joins import skew_join
from stockweave.plans.allocation.first_fit import allocate_first_fit
from stockweave.plans.allocation.quantities import allocate_quantities
from stockweave.plans.allocation.turns import bin_assignments
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def compare_allocation_rules(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the three allocation rules on current demand and compare their picking metrics.

    Returns one row per rule with the number of pick ``stops`` (one per line and bin), the allocated
    quantity (``promised``), how much of it is in stock at a valid bin (``pickable``), and the
    number of over-allocated SKU and bin pairs (``short_bins``).
    """
    warehouse = Warehouse(spark, source, settings)
    assigned_lines = skew_join(
        warehouse.dated_demand(), bin_assignments(warehouse), ["order_id", "sku"]
    )
    allocations_by_rule = {
        "turns": assigned_lines.select("sku", "bin", "need"),
        "first_fit": allocate_first_fit(spark, source, settings).select(
            "sku", "bin", "need"
        ),
        "quantities": allocate_quantities(spark, source, settings).select(
            "sku", "bin", "qty"
        ),
    }
    summaries = (
        _summarize_allocation(
            rule, allocations.toDF("sku", "bin", "qty"), warehouse.bin_stock()
        )
        for rule, allocations in allocations_by_rule.items()
    )
    return reduce(DataFrame.union, summaries).fillna(0)


def _summarize_allocation(
    rule: str, allocations: DataFrame, stock: DataFrame
) -> DataFrame:
    on_hand_qty = coalesce("pieces", lit(0))
    return (
        allocations.filter(isnotnull("bin"))
        .groupBy("sku", "bin")
        .agg(count("*").alias("lines"), F.sum("qty").alias("qty"))
        .join(stock, ["sku", "bin"], "left")
        .select(
            lit(rule).alias("rule"),
            F.sum("lines").alias("stops"),
            F.sum("qty").alias("promised"),
            F.sum(least("qty", on_hand_qty)).alias("pickable"),
            count_if(col("qty") > on_hand_qty).alias("short_bins"),
        )
    )
