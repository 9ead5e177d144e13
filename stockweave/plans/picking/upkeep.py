"""Pick queue maintenance: purge, refresh and regroup queued orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, sha2, struct

from stockweave.functions.aggregates import order_group_key
from stockweave.operators.joins import left_join
from stockweave.plans.job import Job, StepResult
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import Counted
from stockweave.sources.store import Transaction

# Columns that the ERP can still update after an order has been queued.
_UPDATABLE_COLUMNS = ["priority", "amount", "status", "expected_invoice_on"]


def purge_closed_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Delete orders that are no longer live in the ERP, and return the stored pick queue.

    An extract with no live orders is probably faulty, so nothing is deleted and the run log
    records the step as ``refused``.
    """
    job = Job(
        "purge_closed_orders", Warehouse(spark, source, settings), store, ["pick_queue"]
    )
    job.run("orders_purged", remove_closed_orders)
    return job.store.read("pick_queue")


def refresh_pick_queue(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Update the priority, amount, status and invoice date of queued orders from the ERP.

    Returns every queue row with a ``changed`` flag.
    """
    job = Job(
        "refresh_pick_queue", Warehouse(spark, source, settings), store, ["pick_queue"]
    )
    refreshed = job.run("orders_refreshed", update_orders_from_erp).rows
    return refreshed.select(
        "order_id", "generated_on", *_UPDATABLE_COLUMNS, "loaded_at", "changed"
    )


def regroup_pick_queue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each customer's queued orders across all loads; the stored groups cover one load each.

    ``former_groups`` is the number of stored groups merged into the new group.
    """
    queue = Warehouse(spark, source, settings).table("pick_queue")
    queue = queue.filter("customer_id IS NOT NULL AND order_id IS NOT NULL")
    groups = (
        queue.groupBy("customer_id", "order_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("customer_order_count"),
            count("*").alias("distinct_orders"),
            order_group_key("order_id").alias("order_group"),
        )
    )
    # Group keys are long for large customers, so hash them to reduce shuffle size.
    former_group_counts = queue.groupBy("customer_id").agg(
        count_distinct(sha2("order_group", 256)).alias("former_groups")
    )
    return groups.join(former_group_counts, "customer_id")


def remove_closed_orders(
    warehouse: Warehouse, change: Transaction
) -> Counted | StepResult:
    """Delete orders that are no longer live from the pick queue. Runs as a job step."""
    live_orders = warehouse.live_orders().select("order_id")
    if live_orders.isEmpty():
        return StepResult(None, 0, "refused", "the extract holds no live order")
    queued_orders = warehouse.table("pick_queue").groupBy("order_id").count()
    closed_orders = queued_orders.join(live_orders, "order_id", "left_anti")
    return change.delete("pick_queue", closed_orders, ["order_id"], F.sum("count"))


def update_orders_from_erp(warehouse: Warehouse, change: Transaction) -> Counted:
    """Update queued orders that have changed in the ERP. Runs as a job step."""
    queue = warehouse.table("pick_queue")
    values = struct(*_UPDATABLE_COLUMNS)
    erp_orders = warehouse.ours("erp_suggestions").select(
        "order_id", values.alias("erp")
    )
    latest_values = coalesce("erp", values)
    refreshed = (
        left_join(queue, erp_orders, "order_id")
        .withColumn("changed", latest_values != values)
        .withColumns({name: latest_values[name] for name in _UPDATABLE_COLUMNS})
        .select(*queue.columns, "changed")
    )
    return change.revise("pick_queue", refreshed, ["order_id"])
