"""Reports on discrepancies between the ERP, the shelf and stocktake ledgers, and the tag queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from stockweave.functions.aggregates import first_by, latest_first
from stockweave.functions.codes import is_shelf_address, normalize_address
from stockweave.operators.joins import semi_join
from stockweave.plans.warehouse import SHELF, STOCKTAKE, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def stock_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile ERP stock with the shelves, stocktake and queue, returning mismatched pieces.

    ``finding`` is the first match among ``unaccounted`` (only in the ERP), ``not_in_erp``,
    ``several_bins`` and ``still_queued`` (queued although already in a bin).
    """
    warehouse = Warehouse(spark, source, settings)
    erp_tags = warehouse.stock_tags().select("barcode", lit("erp").alias("place"))
    queued_tags = warehouse.table("tag_queue").select(
        "barcode", lit("queue").alias("place")
    )
    ledger_tags = warehouse.table("warehouse_tags").select(
        "barcode",
        concat(lit("ledger "), "ledger").alias("place"),
        when(col("ledger") == SHELF, col("bin")).alias("shelf_bin"),
    )
    origin_by_flag = {
        "in_erp": "erp",
        "on_shelf": f"ledger {SHELF}",
        "in_stocktake": f"ledger {STOCKTAKE}",
        "queued": "queue",
    }
    is_in_bin = col("on_shelf") | col("in_stocktake")
    is_in_warehouse = is_in_bin | col("queued")
    finding = (
        when(col("in_erp") & ~is_in_warehouse, "unaccounted")
        .when(is_in_warehouse & ~col("in_erp"), "not_in_erp")
        .when(col("shelf_bins") > 1, "several_bins")
        .when(col("queued") & is_in_bin, "still_queued")
    )
    return (
        erp_tags.union(queued_tags)
        .unionByName(ledger_tags, allowMissingColumns=True)
        .filter(isnotnull("barcode"))
        .groupBy("barcode")
        .agg(
            *(
                bool_or(col("place") == origin).alias(flag)
                for flag, origin in origin_by_flag.items()
            ),
            count_distinct("shelf_bin").alias("shelf_bins"),
        )
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )


def stocktake_variance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare counted and booked pieces per bin and SKU, for the bins covered by the stocktake.

    Pieces are matched by barcode, so a swap shows as one ``missing`` and one ``surplus``.
    """
    warehouse = Warehouse(spark, source, settings)
    ledger = col("ledger")
    is_booked = col("is_booked")
    is_counted = col("is_counted")
    ledger_entries = warehouse.table("warehouse_tags").filter(
        ledger.isin(SHELF, STOCKTAKE) & isnotnull("barcode") & isnotnull("bin")
    )
    variances = (
        ledger_entries.groupBy("bin", "sku", "barcode")
        .agg(
            bool_or(ledger == SHELF).alias("is_booked"),
            bool_or(ledger == STOCKTAKE).alias("is_counted"),
        )
        .groupBy("bin", "sku")
        .agg(
            count_if(is_booked).alias("booked"),
            count_if(is_counted).alias("counted"),
            count_if(is_booked & ~is_counted).alias("missing"),
            count_if(is_counted & ~is_booked).alias("surplus"),
        )
    )
    return semi_join(variances, ledger_entries.filter(ledger == STOCKTAKE), "bin")


def misspelled_bins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List bin addresses with lowercase letters or padding, and the last user to enter each.

    Jobs treat each unnormalized address as a separate bin, which splits the real bin's balance.
    """
    return (
        Warehouse(spark, source, settings)
        .table("warehouse_tags")
        .withColumn("proper_bin", normalize_address("bin"))
        .filter(is_shelf_address("bin") & (col("bin") != col("proper_bin")))
        .groupBy("bin", "proper_bin")
        .agg(
            count("*").alias("bookings"),
            F.max("scanned_at").alias("last_scan"),
            first_by("user_name", latest_first("scanned_at"), "user_name").alias(
                "last_user"
            ),
        )
    )
