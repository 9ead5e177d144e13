"""Inventory health reports: days of cover, broken size runs and stock age."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from stockweave.functions.aggregates import sorted_set
from stockweave.functions.codes import extract_aisle, is_shelf_address
from stockweave.functions.times import DAY, elapsed_time, timestamp_literal
from stockweave.operators.joins import skew_join
from stockweave.plans.warehouse import SHELF, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source

_AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def stock_cover(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lookback_days: int = 28,
) -> DataFrame:
    """Estimate the days of cover for each SKU's free stock at the recent order rate.

    Free stock is stock minus queued demand, floored at zero. The rate is computed over the
    ``lookback_days`` before the run date. ``cover_days`` is null for SKUs with no orders in that
    window, which indicates dead stock.
    """
    warehouse = Warehouse(spark, source, settings)
    start_date = settings.run_date - timedelta(lookback_days)
    end_date = settings.run_date - DAY
    recent_demand = (
        warehouse.dated_lines()
        .filter(col("generated_on").between(start_date, end_date))
        .groupBy("sku")
        .agg(F.sum("suggested_qty").alias("ordered"))
    )
    queued_demand = warehouse.demand().groupBy("sku").agg(F.sum("need").alias("needed"))
    free_stock = expr("greatest(stock - coalesce(needed, 0), 0)")
    return (
        warehouse.sku_stock()
        .join(queued_demand, "sku", "left")
        .join(recent_demand, "sku", "left")
        .select(
            "sku",
            "stock",
            free_stock.alias("free_stock"),
            coalesce("ordered", lit(0)).alias("recent_pieces"),
            (free_stock * lookback_days / col("ordered")).alias("cover_days"),
        )
    )


def broken_size_runs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the style and color combinations with shelf stock in some sizes but not in others."""
    warehouse = Warehouse(spark, source, settings)
    style_skus = (
        warehouse.ours("erp_tags").select("style_code", "sku").dropna().distinct()
    )
    variant_stock = (
        warehouse.variants().dropna().join(warehouse.sku_stock(), "sku", "left")
    )
    size_label = col("size_label")
    is_in_stock = isnotnull("pieces")
    return (
        skew_join(style_skus, variant_stock, "sku")
        .groupBy("style_code", "color", size_label)
        .agg(F.sum("stock").alias("pieces"))
        .groupBy("style_code", "color")
        .agg(
            sorted_set(when(is_in_stock, size_label)).alias("sizes_present"),
            sorted_set(when(~is_in_stock, size_label)).alias("sizes_missing"),
            F.sum("pieces").alias("pieces"),
        )
        .filter("size(sizes_present) > 0 AND size(sizes_missing) > 0")
    )


def approx_shelf_age_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of shelf age in days per aisle, using mergeable quantile sketches."""
    age_days = elapsed_time("scanned_at", timestamp_literal(settings.run_time), DAY)
    quantiles = percentile_approx(
        age_days, list(_AGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        Warehouse(spark, source, settings)
        .ledger(SHELF)
        .filter(is_shelf_address("bin") & isnotnull("scanned_at"))
        .groupBy(extract_aisle("bin").alias("aisle"))
        .agg(
            count("*").alias("pieces"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_AGE_QUANTILES)
            ),
        )
    )
