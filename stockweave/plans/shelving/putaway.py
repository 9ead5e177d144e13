"""Putaway recommendations: shelving priority and target bins for queued pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, isnotnull, lit, when

from stockweave.operators.joins import left_join, skew_join
from stockweave.operators.matching import match_fifo
from stockweave.plans.stock.bins import get_fullest_bins
from stockweave.plans.warehouse import Warehouse, line_sort_columns
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def shelving_priority(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prioritize queued pieces for shelving by matching them FIFO to order lines short of stock.

    A SKU's lines consume shelved stock first, then queued pieces, which are numbered by barcode in
    ``piece_no``. Unmatched pieces are excluded.
    """
    warehouse = Warehouse(spark, source, settings)
    stock = warehouse.sku_stock()
    supply = stock.withColumnRenamed("stock", "qty").unionByName(
        warehouse.waiting_pieces().withColumn("qty", lit(1)), allowMissingColumns=True
    )
    demand = warehouse.dated_demand().withColumnRenamed("need", "qty")
    matches = match_fifo(
        supply, [asc_nulls_first("barcode")], demand, line_sort_columns(), ["sku"]
    )
    piece_no = col("served_before") + 1 - coalesce("stock", lit(0))
    return left_join(matches.filter(isnotnull("barcode")), stock, "sku").select(
        "barcode", "sku", piece_no.alias("piece_no"), "order_id", "line_id"
    )


def putaway_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a bin for each queued piece: the fullest bin for its SKU, falling back to its style.

    ``basis`` records which rule matched: ``sku``, ``style`` or ``none``.
    """
    warehouse = Warehouse(spark, source, settings)
    stock = warehouse.bin_stock().filter(isnotnull("sku"))
    sku_styles = (
        warehouse.ours("erp_tags")
        .dropna(subset=["sku", "style_code"])
        .groupBy("sku")
        .agg(F.min("style_code").alias("style_code"))
    )
    style_stock = (
        skew_join(stock, sku_styles, "sku")
        .groupBy("style_code", "bin")
        .agg(F.sum("pieces").alias("pieces"))
    )
    sku_bins = get_fullest_bins(stock, "sku").selectExpr("sku", "bin AS sku_bin")
    style_bins = skew_join(
        sku_styles, get_fullest_bins(style_stock, "style_code"), "style_code"
    )
    candidate_bins = sku_bins.join(
        style_bins.selectExpr("sku", "bin AS style_bin"), "sku", "full"
    )
    basis = when(isnotnull("sku_bin"), "sku").when(isnotnull("style_bin"), "style")
    return left_join(warehouse.waiting_pieces(), candidate_bins, "sku").select(
        "barcode",
        "sku",
        coalesce("sku_bin", "style_bin").alias("bin"),
        basis.otherwise("none").alias("basis"),
    )
