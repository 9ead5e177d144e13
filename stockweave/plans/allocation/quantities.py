"""FIFO allocation by quantity: oldest orders first, capped at on-hand stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from stockweave.operators.joins import left_join
from stockweave.operators.matching import match_fifo
from stockweave.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from stockweave.plans.warehouse import Warehouse, line_sort_columns
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def demand_positions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each outstanding line's queue position and cumulative demand within its SKU."""
    return _rank_demand_lines(Warehouse(spark, source, settings)).select(
        "line_id", "order_id", "sku", "generated_on", "need", "position", "running_need"
    )


def allocate_quantities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each line's quantity across bins, oldest order and fullest bin first.

    Any shortage is returned with a null bin, so each line's rows sum to its ``need``.
    """
    warehouse = Warehouse(spark, source, settings)
    demand = warehouse.dated_demand().withColumnRenamed("need", "qty")
    # Model the shortage as a virtual bin that sorts last and can cover all demand.
    shortage_bins = (
        warehouse.outstanding_lines().groupBy("sku").agg(F.sum("need").alias("qty"))
    )
    supply = (
        warehouse.bin_stock()
        .filter(isnotnull("sku"))
        .withColumnRenamed("pieces", "qty")
        .unionByName(shortage_bins, allowMissingColumns=True)
        .withColumn("balance", when(isnotnull("bin"), col("qty")))
    )
    supply_order = [desc_nulls_last("balance"), asc("bin")]
    allocations = match_fifo(supply, supply_order, demand, line_sort_columns(), ["sku"])
    return allocations.select("line_id", "order_id", "sku", "bin", "qty")


def order_readiness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each queued order's fill rate when stock is allocated to older orders first."""
    warehouse = Warehouse(spark, source, settings)
    available_qty = coalesce("stock", lit(0)) - (col("running_need") - col("need"))
    return (
        left_join(_rank_demand_lines(warehouse), warehouse.sku_stock(), "sku")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_if(available_qty >= col("need")).alias("full_lines"),
            F.sum("need").alias("needed"),
            F.sum(least("need", greatest(available_qty, lit(0)))).alias("covered"),
        )
        .withColumn("fill_rate", col("covered") / col("needed"))
    )


def sku_shortages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return SKUs whose demand exceeds stock, with the shortage before and after putaway."""
    warehouse = Warehouse(spark, source, settings)
    pending_putaway = (
        warehouse.waiting_pieces().groupBy("sku").agg(count("*").alias("waiting"))
    )
    return (
        warehouse.demand()
        .groupBy("sku")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("need").alias("needed"),
        )
        .join(warehouse.sku_stock(), "sku", "left")
        .join(pending_putaway, "sku", "left")
        .fillna(0, ["stock", "waiting"])
        .withColumn("shortage", col("needed") - col("stock"))
        .filter(col("shortage") > 0)
        .withColumn("shortage_after_shelving", expr("greatest(shortage - waiting, 0)"))
    )


def _rank_demand_lines(warehouse: Warehouse) -> DataFrame:
    return with_running_aggregates(
        warehouse.dated_demand(),
        ["sku"],
        line_sort_columns(),
        position=running_count(),
        running_need=running_sum("need"),
    )
