"""Group queued demand into pick lists and pick waves."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    sha2,
    unhex,
    when,
)

from stockweave.functions.aggregates import sorted_set
from stockweave.functions.codes import is_shelf_address
from stockweave.operators.joins import salted_left_join, skew_join
from stockweave.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize


def customer_pick_lists(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the assigned lines of each customer's order group into one pick list, in bin order.

    An order without a group gets its own list. SKUs in the same bin share a ``stop_no``.
    """
    warehouse = Warehouse(spark, source, settings)
    # list_id concatenates all order IDs and can be long, so join on its hash and restore it last.
    order_lists = (
        warehouse.table("pick_queue")
        .groupBy("order_id")
        .agg(coalesce(F.min("order_group"), "order_id").alias("list_id"))
        .withColumn("list_key", unhex(sha2("list_id", 256)))
    )
    assigned_lines = warehouse.outstanding_lines().where(is_shelf_address("bin"))
    lines = skew_join(
        assigned_lines, order_lists.select("order_id", "list_key"), "order_id"
    )
    picks = lines.groupBy("list_key", "bin", "sku").agg(
        F.sum("need").alias("pieces"), sorted_set("order_id").alias("order_ids")
    )
    stops = with_running_aggregates(
        lines.select("list_key", "bin").distinct(),
        ["list_key"],
        ["bin"],
        stop_no=running_count(),
    )
    list_id_lookup = order_lists.select("list_key", "list_id").distinct()
    numbered_picks = materialize(skew_join(picks, stops, ["list_key", "bin"]))
    return salted_left_join(numbered_picks, list_id_lookup, "list_key").select(
        "list_id", "stop_no", "bin", "sku", "pieces", "order_ids"
    )


def pick_waves(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity: int = 500,
    waves_per_batch: int = 200,
) -> DataFrame:
    """Bin-pack queued orders into waves of at most ``capacity`` pieces, never splitting a customer.

    A customer who exceeds the capacity gets a dedicated wave. The rest are sorted by their oldest
    order and split into batches of about ``waves_per_batch`` waves, which are packed in parallel.
    Only the last wave of a batch can be less than half full.
    """
    warehouse = Warehouse(spark, source, settings)
    queued_orders = (
        warehouse.table("pick_queue")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("generated_on").alias("since"),
        )
    )
    customer_key = expr("coalesce('customer ' || customer_id, 'order ' || order_id)")
    orders = (
        warehouse.outstanding_lines()
        .groupBy("order_id")
        .agg(F.sum("need").alias("pieces"))
        .join(queued_orders, "order_id")
        .withColumn("party", customer_key)
    )
    within_capacity = col("pieces") <= capacity
    customer_totals = with_running_aggregates(
        orders.groupBy("party").agg(
            F.sum("pieces").alias("pieces"), F.min("since").alias("since")
        ),
        [],
        [asc_nulls_last("since"), "party"],
        number=running_count(),
        through=running_sum(when(within_capacity, col("pieces"))),
    )

    def pack_batch(batch: pd.DataFrame) -> pd.DataFrame:
        largest_first = batch.sort_values(["pieces", "number"], ascending=[False, True])
        wave_ids = _assign_waves_best_fit(
            largest_first["number"].tolist(), largest_first["pieces"], capacity
        )
        return pd.DataFrame({"party": largest_first["party"], "wave_id": wave_ids})

    pieces_per_batch = max(waves_per_batch, 2) * capacity
    shared_waves = (
        customer_totals.where(within_capacity)
        .withColumn("stretch", ceil(col("through") / pieces_per_batch))
        .select("stretch", "party", "number", "pieces")
        .groupBy("stretch")
        .applyInPandas(pack_batch, "party string, wave_id long")
    )
    dedicated_waves = customer_totals.where(~within_capacity).selectExpr(
        "party", "number AS wave_id"
    )
    return skew_join(orders, shared_waves.unionByName(dedicated_waves), "party").select(
        "order_id", "customer_id", "pieces", "wave_id"
    )


def _assign_waves_best_fit(
    item_ids: list[int], sizes: pd.Series, capacity: int
) -> list[int]:
    """Assign each item to the fullest wave that fits it. A wave takes its first item's ID."""
    open_waves: list[tuple[int, int]] = []
    wave_ids = []
    for item_id, size in zip(item_ids, sizes):
        index = bisect_left(open_waves, (size, 0))
        remaining, wave_id = (
            open_waves.pop(index) if index < len(open_waves) else (capacity, item_id)
        )
        insort(open_waves, (remaining - size, wave_id))
        wave_ids.append(wave_id)
    return wave_ids
