"""Ship-complete order release.

Whether an order is released depends on which older orders were released, across all SKUs. Most
orders can be decided from bounds alone: an order is safe if it fits even when every undecided older
order is released, and blocked if it does not fit even when none is. Each iteration applies both
checks to all orders in parallel, tightening the bounds for the next. It also processes a bounded
number of the oldest claims sequentially, so that long dependency chains still make progress.

A *claim* is one order's demand for one SKU. Its *slack* is the stock remaining after deducting the
claim itself and the claims of older orders known to be released.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count_if, lit, when

from stockweave.operators.joins import semi_join, left_join, skew_join
from stockweave.operators.running import running_sum, with_running_aggregates
from stockweave.plans.warehouse import Warehouse, order_sort_columns
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize, materialize_counted


def release_complete_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Release the orders that can ship complete, oldest first.

    A blocked order reserves no stock, leaving it available to later orders. ``short_skus`` counts
    the SKUs with insufficient stock at the order's position in the queue.
    """
    warehouse = Warehouse(spark, source, settings)
    demand = (
        warehouse.dated_demand()
        .groupBy("generated_on", "order_id", "sku")
        .agg(F.sum("need").alias("need"))
    )
    claims = materialize(
        left_join(demand, warehouse.sku_stock(), "sku")
        .withColumn("slack", coalesce("stock", lit(0)) - col("need"))
        .drop("stock")
    )
    blocked_orders = _find_blocked_orders(claims, settings.task_rows).withColumn(
        "released", lit(False)
    )
    decided_claims = left_join(claims, blocked_orders, "order_id").fillna(
        {"released": True}
    )
    return (
        _deduct_released_claims(decided_claims)
        .groupBy("order_id")
        .agg(
            F.sum("need").alias("pieces"),
            bool_and("released").alias("released"),
            count_if(col("slack") < 0).alias("short_skus"),
        )
    )


def _find_blocked_orders(claims: DataFrame, task_rows: int) -> DataFrame:
    """Return the ``order_id`` of every order that cannot be released."""
    blocked_orders = claims.select("order_id").limit(0)
    pending_claims = claims.withColumn("released", lit(False))
    while True:
        open_claims = (
            _deduct_released_claims(pending_claims)
            .where(~col("released"))
            .drop("released")
        )
        order_status = materialize(
            open_claims.groupBy("order_id").agg(
                (F.min("slack") < 0).alias("hopeless"),
                (~bool_or("contested")).alias("safe"),
            )
        )
        blocked_orders = blocked_orders.union(
            order_status.where("hopeless").select("order_id")
        )

        # Prune SKUs with enough stock for all of their claims, since they cannot block any order.
        feasible_claims = skew_join(
            open_claims, order_status.where("NOT hopeless"), "order_id"
        )
        competing_claims, claim_count = materialize_counted(
            semi_join(feasible_claims, feasible_claims.where("contested"), "sku").drop(
                "hopeless", "contested"
            )
        )
        is_last_iteration = claim_count <= task_rows
        decisions = _decide_orders_sequentially(
            competing_claims
            if is_last_iteration
            else _get_oldest_claims(competing_claims, task_rows)
        )
        blocked_orders = blocked_orders.union(
            decisions.where("NOT fits").select("order_id")
        )
        if is_last_iteration:
            return blocked_orders
        pending_claims = (
            left_join(competing_claims, decisions, "order_id")
            .where("fits IS NOT FALSE")
            .withColumn("released", coalesce("fits", "safe"))
            .drop("fits", "safe")
        )


def _deduct_released_claims(claims: DataFrame) -> DataFrame:
    """Deduct older released claims from ``slack``; flag ``contested`` if older open ones exceed it."""
    released_qty = when(col("released"), col("need")).otherwise(0)
    open_qty = col("need") - released_qty
    running_totals = with_running_aggregates(
        claims,
        ["sku"],
        order_sort_columns(),
        taken=running_sum(released_qty),
        wanted=running_sum(open_qty),
    )
    return (
        running_totals.withColumn("slack", col("slack") - (col("taken") - released_qty))
        .withColumn("contested", col("wanted") - open_qty > col("slack"))
        .drop("taken", "wanted")
    )


def _get_oldest_claims(claims: DataFrame, limit: int) -> DataFrame:
    """Return the claims of the oldest orders, up to ``limit`` rows, without splitting an order."""
    claim_counts = claims.groupBy("generated_on", "order_id").count()
    running_counts = with_running_aggregates(
        claim_counts, [], order_sort_columns(), through=running_sum("count")
    )
    return semi_join(claims, running_counts.where(col("through") <= limit), "order_id")


def _decide_orders_sequentially(claims: DataFrame) -> DataFrame:
    """Decide in one task whether each order ``fits``. Input must include all older open claims."""
    sorted_claims = claims.repartition(1).sortWithinPartitions(*order_sort_columns())
    input_df = sorted_claims.select("order_id", "sku", "need", "slack")
    return materialize(
        input_df.mapInPandas(_decide_order_batches, "order_id string, fits boolean")
    )


def _decide_order_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reserved_by_sku: Counter[str] = Counter()
    decisions = []
    rows = (claim for batch in batches for claim in batch.itertuples())
    for order_id, group in groupby(rows, attrgetter("order_id")):
        claims = list(group)
        can_fulfill = all(reserved_by_sku[claim.sku] <= claim.slack for claim in claims)
        if can_fulfill:
            reserved_by_sku.update({claim.sku: claim.need for claim in claims})
        decisions.append((order_id, can_fulfill))
    if decisions:
        yield pd.DataFrame(decisions, columns=["order_id", "fits"])
