"""Work queues updated from ERP change streams instead of by polling full tables.

The other source tables are re-read for every micro-batch, since a new piece or order comes with
new scans or a new header. They are filtered by the batch's keys during the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stockweave.operators.joins import anti_join, semi_join
from stockweave.plans.demand.lines import open_lines
from stockweave.plans.job import open_store
from stockweave.plans.picking.headers import order_headers
from stockweave.plans.shelving.queue import new_tags
from stockweave.plans.shelving.upkeep import remove_inventoried_tags
from stockweave.plans.warehouse import STOCKTAKE, Warehouse
from stockweave.sources.schemas import INT, MONEY, TEXT, columns
from stockweave.sources.store import Transaction, Store
from stockweave.streaming.sink import StoreSink, read_matching_rows

LIVE_PICK_QUEUE = "live_pick_queue"
_STREAMED_TAGS = "streamed_tags"
_PREEXISTING_ORDERS = "orders_before_stream"


def start_tag_queue(sink: StoreSink, erp_tags: DataFrame) -> StreamingQuery:
    """Start a stream that adds incoming tags to ``tag_queue`` and removes those under stocktake.

    Queued barcodes are tracked across batches, so a redelivered barcode is never added twice.
    """
    open_store(sink.store.spark, sink.source, sink.store.path, ["tag_queue"])
    return sink.start(
        "tag_queue", erp_tags, _merge_tags, {_STREAMED_TAGS: columns(barcode=TEXT)}
    )


def start_pick_queue(sink: StoreSink, erp_suggestions: DataFrame) -> StreamingQuery:
    """Start a stream that merges order changes into ``live_pick_queue``.

    Open orders are inserted, live orders updated and all others deleted. The table is initialized
    with one row per order in ``pick_queue``; ``is_new`` flags orders added since then.
    """
    with sink.store.change() as change:
        if LIVE_PICK_QUEUE not in change:
            queue = sink.warehouse().using(change).table("pick_queue")
            change.replace(LIVE_PICK_QUEUE, _deduplicate_orders(queue))
    return sink.start("pick_queue", erp_suggestions, _merge_suggestions)


def start_order_lines(
    sink: StoreSink, erp_suggestion_lines: DataFrame
) -> StreamingQuery:
    """Start a stream that appends incoming lines of new open orders to ``order_lines``.

    An order is new if it had no lines when the stream first started. Preexisting orders are
    recorded only once, so a new order's first lines do not exclude its lines in later batches.
    """
    open_store(sink.store.spark, sink.source, sink.store.path, ["order_lines"])
    with sink.store.change() as change:
        if _PREEXISTING_ORDERS not in change:
            change.replace(
                _PREEXISTING_ORDERS, change["order_lines"].select("order_id").distinct()
            )
    return sink.start("order_lines", erp_suggestion_lines, _merge_lines)


def read_streamed_lines(store: Store) -> DataFrame:
    """Return the stored lines of orders added since the order lines stream first started."""
    snapshot = store.snapshot()
    return anti_join(snapshot["order_lines"], snapshot[_PREEXISTING_ORDERS], "order_id")


def _merge_tags(batch: DataFrame, warehouse: Warehouse, change: Transaction) -> None:
    batch_tables = {
        "erp_tags": batch,
        "warehouse_tags": semi_join(
            warehouse.table("warehouse_tags"), batch, "barcode"
        ),
        "tag_queue": read_matching_rows(change, "tag_queue", batch, "barcode"),
    }
    candidates = new_tags(warehouse.using(batch_tables))
    already_queued = read_matching_rows(change, _STREAMED_TAGS, batch, "barcode")
    appended = change.append(
        "tag_queue", candidates.join(already_queued, "barcode", "left_anti")
    )
    change.append(_STREAMED_TAGS, appended.rows.select("barcode"))
    inventoried_tags = read_matching_rows(
        change, "tag_queue", warehouse.ledger(STOCKTAKE), "barcode"
    )
    remove_inventoried_tags(warehouse.using({"tag_queue": inventoried_tags}), change)


def _deduplicate_orders(queue: DataFrame) -> DataFrame:
    return (
        queue.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            lit(None).cast(INT).alias("status"),
            lit(None).cast(MONEY).alias("amount"),
            lit(False).alias("is_new"),
        )
    )


def _merge_suggestions(
    batch: DataFrame, warehouse: Warehouse, change: Transaction
) -> None:
    settings = warehouse.settings
    # An order's status never decreases, so its highest status in a batch is the latest.
    latest_updates = (
        warehouse.using({"erp_suggestions": batch})
        .ours("erp_suggestions")
        .groupBy("order_id")
        .agg(
            F.max(struct("status", "amount")).alias("last"),
            bool_or(col("status") == settings.open_status).alias("opened"),
        )
    )
    queued_orders = read_matching_rows(change, LIVE_PICK_QUEUE, batch, "order_id").drop(
        "status", "amount"
    )
    headers = semi_join(order_headers(warehouse), batch, "order_id")
    upserts = (
        latest_updates.join(queued_orders, "order_id", "left")
        .filter("is_new IS NOT NULL OR opened")
        .join(
            headers.selectExpr("order_id", "customer_id AS ordered_by"),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            "if(is_new IS NULL, ordered_by, customer_id) AS customer_id",
            "last.status",
            "last.amount",
            "coalesce(is_new, true) AS is_new",
        )
    )
    is_live = coalesce(col("status").isin(*settings.live_statuses), lit(False))
    change.upsert(LIVE_PICK_QUEUE, upserts, ["order_id"], delete_where=~is_live)


def _merge_lines(batch: DataFrame, warehouse: Warehouse, change: Transaction) -> None:
    key = ["line_id", "order_id"]
    batch_tables = {
        "erp_suggestion_lines": batch.dropDuplicates(key),
        "erp_suggestions": semi_join(
            warehouse.table("erp_suggestions"), batch, "order_id"
        ),
    }
    lines = open_lines(warehouse.using(batch_tables))
    preexisting_orders = read_matching_rows(
        change, _PREEXISTING_ORDERS, batch, "order_id"
    )
    existing_lines = read_matching_rows(change, "order_lines", batch, key)
    new_lines = anti_join(
        anti_join(lines, preexisting_orders, "order_id"), existing_lines, key
    )
    change.append("order_lines", new_lines)
