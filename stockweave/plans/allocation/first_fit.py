"""First-fit allocation: each order line is filled from a single bin, so it takes one pick stop."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from operator import sub

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, when, zip_with

from stockweave.plans.allocation.blocks import NO_BIN, Block, Rule, Served, serve_lines
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def allocate_first_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each line, oldest order first, to the first bin with enough stock left to fill it.

    Bins are tried in descending order of initial stock. A line that no bin can fill gets a null bin
    and leaves the stock for later, smaller lines. ``left_in_bin`` is the balance after allocation.
    """
    warehouse = Warehouse(spark, source, settings)
    demand = warehouse.dated_demand().withColumn("copies", lit(1))
    rule = Rule(serve_first_fit, reseed_inconsistent_blocks)
    allocations = serve_lines(demand, warehouse.bin_stock(), rule, settings.task_rows)
    left_in_bin = when(col("bin_rank") != NO_BIN, col("figure")).alias("left_in_bin")
    return allocations.select("line_id", "order_id", "sku", "need", "bin", left_in_bin)


def serve_first_fit(block: Block) -> Served:
    """Allocate the lines of one block. The result's ``effect`` is the quantity taken from each bin.

    Bin balances only decrease, so the search for a given quantity resumes where it last stopped.
    """
    starting_balances = _estimate_starting_balances(block)
    balances = list(starting_balances)
    bin_ranks = list(block.bin_ranks)
    remaining_qtys = list(block.figures)
    resume_index_by_qty: dict[int, int] = defaultdict(int)
    for line_index, qty in enumerate(block.needs):
        if bin_ranks[line_index] != NO_BIN:
            continue
        bin_index = resume_index_by_qty[qty]
        while bin_index < len(balances) and balances[bin_index] < qty:
            bin_index += 1
        resume_index_by_qty[qty] = bin_index
        if bin_index < len(balances):
            balances[bin_index] -= qty
            bin_ranks[line_index], remaining_qtys[line_index] = (
                block.bins_before + bin_index + 1,
                balances[bin_index],
            )
    return Served(
        bin_ranks,
        remaining_qtys,
        [*map(sub, starting_balances, balances)],
        [*map(sub, block.balances, starting_balances)],
    )


def reseed_inconsistent_blocks(served: DataFrame) -> DataFrame:
    """Return blocks whose start state differs from the previous block's end state, reseeded.

    Small lines quickly even out differences between start states, so a block that started with the
    correct total consumption usually ends in exactly the right state, which then seeds the next
    block. If its total was wrong, the next start state is re-estimated from the quantity consumed.
    """

    def array_sum(array_col: str) -> Column:
        return aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + x)

    window = Window.partitionBy("sku").orderBy("block")
    running_totals = served.select(
        "sku", "block", F.sum(array_sum("served.effect")).over(window).alias("taken")
    )
    end_state = zip_with(
        "served.assumed", "served.effect", lambda prior, delta: prior + delta
    )
    previous_states = (
        served.select("sku", "block", end_state.alias("ended"))
        .join(running_totals, ["sku", "block"])
        .withColumn("block", col("block") + 1)
    )
    start_state = when(array_sum("ended") == col("taken"), col("ended")).otherwise(
        array()
    )
    return (
        served.join(previous_states, ["sku", "block"])
        .withColumns(
            {
                "effect_ahead": start_state,
                "need_ahead": col("pieces_before") + col("taken"),
            }
        )
        .filter(col("effect_ahead") != col("served.assumed"))
    )


def _estimate_starting_balances(block: Block) -> list[int]:
    """Return bin balances at the start of the block. If unseeded, assume bins deplete in order."""
    if block.effect_ahead:
        return [
            balance - consumed
            for balance, consumed in zip(block.balances, block.effect_ahead)
        ]
    consumed = block.need_ahead - block.pieces_before
    balances_with_totals = zip(block.balances, accumulate(block.balances))
    return [
        min(max(running_total - consumed, 0), balance)
        for balance, running_total in balances_with_totals
    ]
