"""Post a stocktake: update the shelf ledger from the physical counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from stockweave.functions.aggregates import first_by, latest_first
from stockweave.functions.codes import is_shelf_address
from stockweave.functions.times import timestamp_literal
from stockweave.operators.joins import left_join
from stockweave.plans.job import Job
from stockweave.plans.warehouse import SHELF, STOCKTAKE, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.schemas import conform_to_schema
from stockweave.sources.scratch import materialize_counted

JOURNAL_TABLE = "stocktake_journal"
QUARANTINE_TABLE = "warehouse_tags_quarantine"


def post_stocktake(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Book counted pieces where they were found, and write off those missing from counted bins.

    Each piece's latest row determines its ``action``: found, confirmed or moved for a count; kept
    for a shelf booking, or missing if the bin has been counted since. The store's
    ``warehouse_tags`` ends up with one shelf row per remaining piece. Changes are appended to the
    journal, and rows that are not a valid booking or count are quarantined. The job is idempotent.
    """
    job = Job(
        "post_stocktake", Warehouse(spark, source, settings), store, ["warehouse_tags"]
    )
    is_count = (col("ledger") == STOCKTAKE) & is_shelf_address("bin")
    is_valid = (
        isnotnull("barcode") & (is_count | (col("ledger") == SHELF))
    ).eqNullSafe(True)
    with job.store.change() as txn:
        job.lease.check(txn)
        entries = txn["warehouse_tags"]
        pieces, affected_count = materialize_counted(
            _resolve_stocktake_actions(entries.filter(is_valid)),
            count_if(expr("action <> 'kept' OR entries > 1")),
        )
        result = pieces.select("barcode", "sku", "old_bin", "bin", "action")
        changes = result.filter(col("action").isin("found", "moved", "missing"))
        txn.append(
            JOURNAL_TABLE,
            changes.withColumn("posted_at", timestamp_literal(settings.run_time)),
        )
        quarantined = txn.append(QUARANTINE_TABLE, entries.filter(~is_valid))
        if affected_count or quarantined.total:
            shelved = pieces.filter("action <> 'missing'").withColumn(
                "ledger", lit(SHELF)
            )
            txn.replace("warehouse_tags", conform_to_schema("warehouse_tags", shelved))
    return result


def _resolve_stocktake_actions(entries: DataFrame) -> DataFrame:
    """Return each piece's latest row with its ``old_bin``, ``action`` and ``entries`` count."""
    is_booking = col("ledger") == SHELF
    sort_cols = [latest_first("scanned_at"), is_booking, "bin", "sku", "user_name"]
    pieces = entries.groupBy("barcode").agg(
        first_by(
            struct("ledger", "user_name", "bin", "sku", "scanned_at"), *sort_cols
        ).alias("first"),
        first_by(when(is_booking, col("bin")), ~is_booking, *sort_cols).alias(
            "old_bin"
        ),
        bool_or(is_booking).alias("was_booked"),
        count("*").alias("entries"),
    )
    counted_bins = (
        entries.filter(~is_booking)
        .groupBy("bin")
        .agg(F.max("scanned_at").alias("counted_at"), lit(True).alias("was_counted"))
    )
    counted_since_booking = expr(
        "was_counted AND (scanned_at IS NULL OR counted_at >= scanned_at)"
    )
    action = (
        when(is_booking, when(counted_since_booking, "missing").otherwise("kept"))
        .when(~col("was_booked"), "found")
        .when(col("bin") == col("old_bin"), "confirmed")
        .otherwise("moved")
    )
    return (
        left_join(pieces.select("*", "first.*").drop("first"), counted_bins, "bin")
        .withColumn("action", action)
        .withColumn("bin", when(col("action") != "missing", col("bin")))
    )
