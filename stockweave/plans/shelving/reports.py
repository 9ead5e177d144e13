"""Reports on shelving progress, backlog and lead times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from stockweave.functions.times import (
    SECOND,
    WEEK,
    elapsed_time,
    timestamp_literal,
    parse_load_time,
    to_utc_date,
)
from stockweave.operators.matching import asof_join
from stockweave.operators.running import running_sum, with_running_aggregates
from stockweave.operators.sessions import with_session_start
from stockweave.plans.warehouse import SHELF, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def shelving_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the finished, in-stock, shelved and queued pieces per production order.

    Each in-stock piece counts as exactly one of ``shelved``, ``queued`` and ``unqueued``.
    """
    warehouse = Warehouse(spark, source, settings)
    queued_barcodes = (
        warehouse.table("tag_queue").groupBy("barcode").agg(lit(True).alias("in_queue"))
    )
    is_shelved = isnotnull("signed")
    is_queued = isnotnull("in_queue")
    return (
        warehouse.stock_tags()
        .filter(col("production_order") != "")
        .dropDuplicates(["barcode"])
        .join(warehouse.shelved_pieces(), "barcode", "left")
        .join(queued_barcodes, "barcode", "left")
        .groupBy("production_order")
        .agg(
            count("*").alias("in_stock"),
            count_if(is_shelved).alias("shelved"),
            count_if(is_queued & ~is_shelved).alias("queued"),
        )
        .join(warehouse.production_totals(), "production_order", "left")
        .selectExpr(
            "production_order",
            "coalesce(production_total, 0) AS production_total",
            "in_stock",
            "shelved",
            "queued",
            "in_stock - shelved - queued AS unqueued",
            "shelved / in_stock AS shelved_share",
        )
    )


def tag_queue_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the pieces in the shelving queue by age in whole weeks.

    Age is measured from a piece's earliest parseable load time; pieces without one are grouped
    under a null age. ``claimed`` counts the pieces assigned to a user, and ``tags_at_least`` is
    the cumulative count of pieces of this age or older.
    """
    queue = Warehouse(spark, source, settings).table("tag_queue")
    age_weeks = floor(
        elapsed_time("entered_at", timestamp_literal(settings.run_time), WEEK)
    )
    counts_by_age = (
        queue.filter(isnotnull("barcode"))
        .groupBy("barcode")
        .agg(
            F.min(parse_load_time("loaded_at")).alias("entered_at"),
            bool_or(isnotnull("user_name")).alias("is_claimed"),
        )
        .groupBy(age_weeks.alias("age_weeks"))
        .agg(count("*").alias("tags"), count_if("is_claimed").alias("claimed"))
    )
    cumulative_counts = with_running_aggregates(
        counts_by_age,
        [],
        [desc_nulls_last("age_weeks")],
        tags_at_least=running_sum("tags"),
    )
    return cumulative_counts.withColumn(
        "tags_at_least", when(isnotnull("age_weeks"), col("tags_at_least"))
    )


def daily_shelving_backlog(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily stock entries, exits and the running shelving backlog.

    Only the configured company's pieces are included. A piece enters the ``backlog`` at its first
    stock-entry scan and exits when it is first ``shelved`` or ``dispatched``, whichever is earlier.
    With neither event, it is ``withdrawn`` if the ERP no longer has it in stock. Undated exits are
    counted on the entry date, so the last day's backlog equals the number of pieces still waiting.
    """
    warehouse = Warehouse(spark, source, settings)
    txn_code = col("transaction_code")
    entry_code = settings.stock_entry_transaction
    dispatch_code = settings.dispatch_transaction
    first_scans = (
        warehouse.ours("erp_tag_reads")
        .filter(txn_code.isin(entry_code, dispatch_code) & isnotnull("barcode"))
        .groupBy("barcode")
        .agg(
            F.min(when(txn_code == entry_code, col("read_at"))).alias("entered_at"),
            F.min(when(txn_code == dispatch_code, col("read_at"))).alias(
                "dispatched_at"
            ),
            bool_or(txn_code == dispatch_code).alias("is_dispatched"),
        )
        .filter(isnotnull("entered_at"))
    )
    first_shelf_scans = (
        warehouse.ledger(SHELF)
        .groupBy("barcode")
        .agg(F.min("scanned_at").alias("shelved_at"), lit(True).alias("is_shelved"))
    )
    tags = (
        warehouse.ours("erp_tags")
        .select("barcode", "status")
        .dropDuplicates(["barcode"])
    )
    exited_at = least("shelved_at", "dispatched_at")
    exit_type = (
        when(col("is_shelved") & exited_at.eqNullSafe(col("shelved_at")), "shelved")
        .when(col("is_dispatched"), "dispatched")
        .when(~col("status").eqNullSafe(settings.in_stock_status), "withdrawn")
    )
    events = array(
        struct(lit("entered").alias("event"), to_utc_date("entered_at").alias("day")),
        struct(
            exit_type.alias("event"),
            to_utc_date(greatest("entered_at", exited_at)).alias("day"),
        ),
    )
    event_types = ("entered", "shelved", "dispatched", "withdrawn")
    daily_counts = (
        first_scans.join(tags, "barcode")
        .join(first_shelf_scans, "barcode", "left")
        .select(inline(events))
        .groupBy("day")
        .agg(*(count_if(col("event") == event).alias(event) for event in event_types))
    )
    net_change = col("entered") - col("shelved") - col("dispatched") - col("withdrawn")
    return with_running_aggregates(
        daily_counts, [], ["day"], backlog=running_sum(net_change)
    )


def shelving_sessions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each operator's shelving scans and count distinct pieces and bins per session."""
    scans = (
        Warehouse(spark, source, settings)
        .ledger(SHELF)
        .filter("barcode IS NOT NULL AND scanned_at IS NOT NULL AND user_name <> ''")
    )
    return (
        with_session_start(scans, ["user_name"], "scanned_at", max_gap)
        .groupBy("user_name", "started_at")
        .agg(
            F.max("scanned_at").alias("ended_at"),
            count_distinct("barcode").alias("pieces"),
            count_distinct("bin").alias("bins"),
        )
    )


def scan_to_shelf_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the wait between each shelving scan and the piece's latest preceding stock entry.

    Shelving scans without a preceding stock-entry scan are kept, with a null entry time and wait.
    """
    warehouse = Warehouse(spark, source, settings)
    shelf_scans = (
        warehouse.ledger(SHELF).select("barcode", "scanned_at").dropna().distinct()
    )
    entry_scans = warehouse.stock_entry_scans().withColumnRenamed(
        "read_at", "entered_at"
    )
    matched = asof_join(
        shelf_scans, "scanned_at", entry_scans, "entered_at", ["barcode"]
    )
    return matched.withColumn(
        "wait_seconds", elapsed_time("entered_at", "scanned_at", SECOND)
    )
