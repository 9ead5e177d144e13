"""Reports on bin balances and how they compare with the demand assigned to each bin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stockweave.functions.aggregates import first_by
from stockweave.functions.codes import is_shelf_address
from stockweave.operators.joins import anti_join, left_join, salted_left_join, skew_join
from stockweave.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from stockweave.plans.job import open_store
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import Counted, materialize, materialize_counted

WIDE_TABLE = "line_bins_wide"


def ranked_bin_stock(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the shelved pieces per SKU and bin, and rank each SKU's bins by descending balance.

    Rows with a null SKU get a balance of 0 and a null rank. ``max_rank`` is the maximum number of
    bins for any SKU.
    """
    ranked = rank_bins(Warehouse(spark, source, settings).shelf_balances())
    has_sku = isnotnull("sku")
    return ranked.select(
        "sku",
        "bin",
        when(has_sku, col("pieces")).otherwise(0).alias("balance"),
        when(has_sku, col("bin_rank")).alias("bin_rank"),
        ranked.filter(has_sku).select(F.max("bin_rank")).scalar().alias("max_rank"),
    )


def pivot_ranked_bins(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Return each outstanding line with arrays of its SKU's bins and balances, fullest first.

    Also writes the table ``line_bins_wide`` to the store for spreadsheet users, with the two
    arrays pivoted into the columns ``bin_1``, ``balance_1``, ``bin_2`` and so on.
    """
    with open_store(spark, source, store).change() as txn:
        warehouse = Warehouse(spark, source, settings).using(txn)
        bin_lists, max_bins = _collect_bin_lists(warehouse.shelf_balances())
        line_cols = ["line_id", "order_id", "sku", "need"]
        lines_with_bins = salted_left_join(
            materialize(warehouse.demand().select(*line_cols)), bin_lists, "sku"
        ).select(
            *line_cols,
            *(coalesce(name, array()).alias(name) for name in ("bins", "balances")),
        )
        pivot_exprs = [
            f"get({name}s, {index}) AS {name}_{index + 1}"
            for index in range(max_bins)
            for name in ("bin", "balance")
        ]
        txn.drop(WIDE_TABLE)
        # Write the arrays along with the pivoted columns so that the join runs only once.
        txn.create(
            WIDE_TABLE, lines_with_bins.selectExpr(*line_cols, *pivot_exprs).schema
        )
        written, _ = txn.replace(
            WIDE_TABLE, lines_with_bins.selectExpr("*", *pivot_exprs)
        )
    return written.select(*lines_with_bins.columns)


def overcommitted_bins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the bins whose assigned lines need more pieces of a SKU than the bin holds."""
    warehouse = Warehouse(spark, source, settings)
    return (
        warehouse.demand()
        .filter(is_shelf_address("bin"))
        .groupBy("sku", "bin")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("need").alias("assigned_need"),
        )
        .join(warehouse.bin_stock(), ["sku", "bin"], "left")
        .withColumn("balance", coalesce("pieces", lit(0)))
        .withColumn("excess", col("assigned_need") - col("balance"))
        .filter(col("excess") > 0)
        .select(
            "bin",
            "sku",
            "line_count",
            "order_count",
            "assigned_need",
            "balance",
            "excess",
        )
    )


def stale_bin_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the outstanding lines assigned to a bin that no longer holds their SKU.

    A line that allocation does not update keeps its previous bin indefinitely. ``better_bin`` is
    the SKU's current fullest bin, or null if the SKU is out of stock.
    """
    warehouse = Warehouse(spark, source, settings)
    stock = warehouse.bin_stock()
    stale_lines = anti_join(
        warehouse.demand().filter(is_shelf_address("bin")), stock, ["sku", "bin"]
    )
    fullest_bins = get_fullest_bins(stock, "sku").selectExpr("sku", "bin AS better_bin")
    return left_join(stale_lines, fullest_bins, "sku").select(
        "line_id", "order_id", "sku", "need", "bin", "better_bin"
    )


def bin_consolidation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose moves that consolidate each SKU stored in multiple bins into its fullest bin.

    A SKU is not moved out of a bin that an outstanding line for it is assigned to. ``frees_bin``
    is true if the proposed moves together empty the source bin.
    """
    warehouse = Warehouse(spark, source, settings)
    stock = warehouse.bin_stock()
    target_bins = get_fullest_bins(stock, "sku").selectExpr("sku", "bin AS to_bin")
    assigned_bins = (
        warehouse.demand().groupBy("sku", "bin").agg(lit(True).alias("awaited"))
    )
    move_plan = left_join(
        stock.join(assigned_bins, ["sku", "bin"], "left"), target_bins, "sku"
    ).withColumn("moves", expr("(bin <> to_bin AND awaited IS NULL) IS TRUE"))
    bin_flags = move_plan.groupBy("bin").agg(bool_and("moves").alias("frees_bin"))
    return skew_join(move_plan.filter("moves"), bin_flags, "bin").selectExpr(
        "sku", "bin AS from_bin", "to_bin", "pieces", "frees_bin"
    )


def rank_bins(balances: DataFrame) -> DataFrame:
    """Add ``bin_rank`` and ``running_pieces`` per SKU, ordered by descending balance."""
    return with_running_aggregates(
        balances,
        ["sku"],
        [desc("pieces"), asc_nulls_last("bin")],
        bin_rank=running_count(),
        running_pieces=running_sum("pieces"),
    )


def get_fullest_bins(balances: DataFrame, key: str) -> DataFrame:
    """Return the ``bin`` with the most ``pieces`` per ``key``, breaking ties by lowest address."""
    return balances.groupBy(key).agg(
        first_by("bin", -col("pieces"), "bin").alias("bin"),
        F.max("pieces").alias("pieces"),
    )


def _collect_bin_lists(balances: DataFrame) -> Counted:
    """Return ``bins`` and ``balances`` arrays per SKU, fullest first, and the maximum length."""
    sort_struct = struct((-col("pieces")).alias("rank"), isnull("bin"), "bin", "pieces")
    bin_lists = (
        balances.filter(isnotnull("sku"))
        .groupBy("sku")
        .agg(sort_array(collect_list(sort_struct)).alias("ranked"))
        .selectExpr("sku", "ranked.bin AS bins", "ranked.pieces AS balances")
    )
    return materialize_counted(bin_lists, F.max(size("bins")))
