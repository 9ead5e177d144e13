"""Streaming queries for bin balances and alerts on pieces that miss their shelving deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stockweave.functions.aggregates import first_by, latest_first
from stockweave.functions.times import timestamp_literal, shift_time
from stockweave.operators.joins import anti_join, semi_join
from stockweave.plans.warehouse import SHELF, Warehouse
from stockweave.session import temporary_config
from stockweave.sources.schemas import LONG, TEXT, TIME, columns
from stockweave.sources.scratch import materialize
from stockweave.sources.store import Transaction
from stockweave.streaming.sink import StoreSink, read_matching_rows

BIN_BALANCES = "bin_balances"
PIECE_LOCATIONS = "piece_locations"
UNSHELVED_ALERTS = "unshelved_alerts"
_PENDING_DEADLINES = "shelving_not_yet_due"

# Use RocksDB because state has a row for every piece ever seen and would exceed the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_bin_balances(sink: StoreSink, warehouse_tags: DataFrame) -> StreamingQuery:
    """Start a query that updates ``bin_balances`` as pieces are shelved, moved and counted.

    ``piece_locations`` stores the latest booking for each piece; older bookings that arrive late
    are ignored. Each micro-batch recomputes the balance of every (bin, SKU) pair that a piece
    moved into or out of.
    """
    bookings = warehouse_tags.select("barcode", "bin", "sku", "scanned_at")
    table_schemas = {
        PIECE_LOCATIONS: columns(barcode=TEXT, bin=TEXT, sku=TEXT, scanned_at=TIME),
        BIN_BALANCES: columns(bin=TEXT, sku=TEXT, balance=LONG, last_scan=TIME),
    }
    valid_bookings = bookings.dropna(subset=["barcode", "scanned_at"])
    return sink.start(BIN_BALANCES, valid_bookings, _merge_bookings, table_schemas)


def start_unshelved_alerts(
    sink: StoreSink,
    erp_tag_reads: DataFrame,
    warehouse_tags: DataFrame,
    allowed: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Start a query that alerts on in-stock pieces not shelved within ``allowed`` of entry.

    Alerts are written to ``unshelved_alerts``. The state store holds each piece's earliest entry
    and shelving times, so late data updates or retracts an alert. A piece that is not yet due
    stays pending, and the first micro-batch after its deadline raises the alert.
    """
    stream_warehouse = sink.warehouse(
        erp_tag_reads=erp_tag_reads, warehouse_tags=warehouse_tags
    )
    entry_scans = (
        stream_warehouse.stock_entry_scans().select("barcode", "read_at").dropna()
    )
    shelf_scans = (
        stream_warehouse.ledger(SHELF).select("barcode", "scanned_at").dropna()
    )
    deadlines = (
        entry_scans.unionByName(shelf_scans, allowMissingColumns=True)
        .groupBy("barcode")
        .agg(
            F.min("read_at").alias("entered_at"),
            F.min("scanned_at").alias("shelved_at"),
        )
        .withColumn("due_at", shift_time("entered_at", allowed))
    )
    schema = columns(barcode=TEXT, entered_at=TIME, due_at=TIME, shelved_at=TIME)
    table_schemas = {UNSHELVED_ALERTS: schema, _PENDING_DEADLINES: schema}
    with temporary_config(deadlines.sparkSession, _ROCKSDB_STATE_CONFIG):
        return sink.start(
            UNSHELVED_ALERTS,
            deadlines,
            _merge_deadlines,
            table_schemas,
            output_mode="update",
        )


def _merge_bookings(
    batch: DataFrame, _warehouse: Warehouse, change: Transaction
) -> None:
    location = struct("bin", "sku", "scanned_at")
    existing_locations = read_matching_rows(
        change, PIECE_LOCATIONS, batch, "barcode"
    ).withColumn("former", location)
    location_updates = (
        batch.unionByName(existing_locations, allowMissingColumns=True)
        .groupBy("barcode")
        .agg(
            first_by(location, latest_first("scanned_at"), "bin", "sku").alias(
                "current"
            ),
            F.max("former").alias("former"),
        )
        .filter("current IS DISTINCT FROM former")
        .select("barcode", "current.*", "former")
    )
    upserted, _ = change.upsert(PIECE_LOCATIONS, location_updates, ["barcode"])

    # Use a struct as the join key so that the join is null-safe on bin and SKU.
    balance_key = struct("bin", "sku").alias("place")
    previous_locations = upserted.filter(isnotnull("former")).select("former.*")
    affected_keys = (
        upserted.select(balance_key)
        .union(previous_locations.select(balance_key))
        .distinct()
    )

    def filter_to_affected_keys(locations: DataFrame) -> DataFrame:
        return semi_join(locations.select("*", balance_key), affected_keys, "place")

    updated_balances = (
        change.select(PIECE_LOCATIONS, filter_to_affected_keys)
        .unionByName(affected_keys, allowMissingColumns=True)
        .groupBy("place.bin", "place.sku")
        .agg(
            count("scanned_at").alias("balance"), F.max("scanned_at").alias("last_scan")
        )
    )
    change.upsert(
        BIN_BALANCES, updated_balances, ["bin", "sku"], delete_where=col("balance") == 0
    )


def _merge_deadlines(
    batch: DataFrame, warehouse: Warehouse, change: Transaction
) -> None:
    updated_deadlines = materialize(batch.filter(isnotnull("entered_at")))
    pending_deadlines = anti_join(
        change[_PENDING_DEADLINES], updated_deadlines, "barcode"
    )
    candidates = pending_deadlines.unionByName(updated_deadlines)
    in_stock_barcodes = warehouse.stock_tags().select("barcode").distinct()
    in_stock_flags = in_stock_barcodes.join(
        candidates, "barcode", "left_semi"
    ).withColumn("in_stock", lit(True))

    is_late = expr("in_stock IS TRUE AND (shelved_at IS NULL OR shelved_at > due_at)")
    is_due = col("due_at") <= timestamp_literal(warehouse.settings.run_time)
    evaluated, _ = change.upsert(
        UNSHELVED_ALERTS,
        candidates.join(in_stock_flags, "barcode", "left"),
        ["barcode"],
        delete_where=~(is_late & is_due),
    )
    change.replace(_PENDING_DEADLINES, evaluated.filter(~is_due).drop("in_stock"))
