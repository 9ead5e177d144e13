"""Production reports: recently finished orders, work in progress and phase lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, isnotnull, lag

from stockweave.functions.aggregates import first_by, latest_first
from stockweave.functions.codes import piece_count
from stockweave.functions.times import DAY, HOUR, elapsed_time, timestamp_literal
from stockweave.operators.quantiles import compute_exact_stats
from stockweave.operators.ranking import top_n_rows
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def latest_production_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top finishing bookings by production order number, with raw piece counts.

    Order numbers are compared as strings. ``settings.production_order_horizon`` sets the row limit.
    """
    moves = Warehouse(spark, source, settings).finishing_moves()
    return top_n_rows(
        moves.select("production_order", "pieces"),
        "production_order",
        settings.production_order_horizon,
        then_by=[asc_nulls_last("pieces")],
    )


def production_in_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unfinished production orders with their expected piece counts.

    ``last_phase`` is the phase of an order's latest booking and ``idle_days`` is the time since
    then. They help identify orders that are stalled or missing a finishing booking.
    """
    return (
        Warehouse(spark, source, settings)
        .ours("erp_production_moves")
        .groupBy("production_order")
        .agg(
            bool_or(col("phase") == settings.finishing_phase).alias("finished"),
            F.max(piece_count("pieces")).alias("pieces"),
            first_by("phase", latest_first("moved_at"), -col("phase")).alias(
                "last_phase"
            ),
            elapsed_time(
                F.max("moved_at"), timestamp_literal(settings.run_time), DAY
            ).alias("idle_days"),
        )
        .filter("NOT finished")
        .drop("finished")
    )


def phase_lead_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lead time statistics, in hours, between consecutive production phases.

    Only an order's first booking in each phase is used, so rework does not affect the result. The
    median and the 90th percentile are exact.
    """
    first_bookings = (
        Warehouse(spark, source, settings)
        .ours("erp_production_moves")
        .filter(isnotnull("moved_at"))
        .groupBy("production_order", "phase")
        .agg(F.min("moved_at").alias("moved_at"))
    )
    # Bookings are already deduplicated, so each window partition has one row per phase.
    window = Window.partitionBy("production_order").orderBy("moved_at", "phase")
    transitions = first_bookings.select(
        lag("phase").over(window).alias("from_phase"),
        col("phase").alias("to_phase"),
        elapsed_time(lag("moved_at").over(window), "moved_at", HOUR).alias("hours"),
    ).filter(isnotnull("from_phase"))
    stats = compute_exact_stats(
        transitions,
        ["from_phase", "to_phase"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return stats.withColumnsRenamed({"count": "transitions", "mean": "mean_hours"})
