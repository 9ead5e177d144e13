"""Queries on the scan log, which is the largest table and is heavily skewed by stray tags."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from stockweave.functions.aggregates import first_by, latest_first
from stockweave.functions.times import to_utc_date
from stockweave.operators.joins import repartition_by_row_count
from stockweave.plans.job import open_store
from stockweave.plans.warehouse import SHELF, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize_counted

SCAN_SUMMARIES = "scan_summaries"
# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def tag_trace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each piece's scan history and the bin where it was last shelved.

    ``route`` lists the piece's transaction codes, ordered by first scan time.
    """
    warehouse = Warehouse(spark, source, settings)
    histories = (
        aggregate_station_visits(warehouse)
        .groupBy("barcode")
        .agg(
            F.sum("scans").alias("scans"),
            F.min("first_read").alias("first_read"),
            F.max("last_read").alias("last_read"),
            collect_route().alias("route"),
        )
    )
    last_bin = first_by("bin", latest_first("scanned_at"), "bin").alias("bin")
    return (
        warehouse.ours("erp_tags")
        .select("barcode", "status")
        .dropDuplicates(["barcode"])
        .join(histories, "barcode", "left")
        .join(
            warehouse.ledger(SHELF).groupBy("barcode").agg(last_bin), "barcode", "left"
        )
        .fillna(0, ["scans"])
        .withColumn("route", coalesce("route", array()))
    )


def deduplicate_scans(warehouse: Warehouse, count: int | None = None) -> DataFrame:
    """Return the company's distinct, non-null ``(barcode, transaction_code, read_at)`` rows.

    Pass the scan log's row count as ``count``, if known, to avoid recomputing it.
    """
    count = warehouse.table("erp_tag_reads").count() if count is None else count
    scans = warehouse.ours("erp_tag_reads").select(
        "barcode", "transaction_code", "read_at"
    )
    return repartition_by_row_count(scans.dropna(), count, *scans.columns).distinct()


def aggregate_station_visits(warehouse: Warehouse) -> DataFrame:
    """Return the distinct scan count and first and last scan time per barcode and transaction."""
    return (
        deduplicate_scans(warehouse)
        .groupBy("barcode", "transaction_code")
        .agg(
            F.count("*").alias("scans"),
            F.min("read_at").alias("first_read"),
            F.max("read_at").alias("last_read"),
        )
    )


def collect_route() -> Column:
    """Collect a tag's transaction codes, one per station, ordered by first scan time."""
    visit = struct("first_read", "transaction_code")
    visits = collect_list(when(isnotnull("transaction_code"), visit))
    return sort_array(visits)["transaction_code"]


def approx_tags_scanned(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Estimate the distinct tags scanned per month and transaction, with totals.

    Overwrites the store's ``scan_summaries`` table with the underlying summaries. An incremental
    load only needs to append its :func:`summarize_scans` output to that table for
    :func:`estimate_distinct_tags` to include it.
    """
    with open_store(spark, source, store).change() as txn:
        summaries = txn.replace(
            SCAN_SUMMARIES, summarize_scans(Warehouse(spark, source, settings))
        )
    return estimate_distinct_tags(summaries.rows)


def summarize_scans(warehouse: Warehouse) -> DataFrame:
    """Return the scan count and a HyperLogLog sketch of tags per UTC month and transaction."""
    return (
        warehouse.ours("erp_tag_reads")
        .dropna(subset=["barcode", "transaction_code", "read_at"])
        .groupBy(
            trunc(to_utc_date("read_at"), "month").alias("month_start"),
            "transaction_code",
        )
        .agg(
            F.count("*").alias("scans"),
            hll_sketch_agg(xxhash64("barcode"), _HLL_LG_CONFIG_K).alias("tags"),
        )
    )


def estimate_distinct_tags(summaries: DataFrame) -> DataFrame:
    """Merge sketches into estimates per month and transaction; a null key marks a total row."""
    return summaries.cube("month_start", "transaction_code").agg(
        F.sum("scans").alias("scans"),
        hll_sketch_estimate(hll_union_agg("tags")).alias("tags_estimate"),
    )


def approx_stray_tags(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    share: float = 0.001,
) -> DataFrame:
    """Find the scan log's heavy hitters, including every tag with more than ``share`` of the scans.

    Each Arrow batch emits only the tags above ``share / 2`` of its rows, which keeps the shuffle
    small. A tag is undercounted by at most ``share / 2`` of each batch, and therefore of the total,
    regardless of row order. Counts are never overestimated.
    """
    tolerance = share / 2

    def count_frequent_tags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            barcodes, counts = pc.value_counts(batch["barcode"]).flatten()
            batch_counts = pa.record_batch({"barcode": barcodes, "scans": counts})
            yield batch_counts.filter(pc.greater(counts, tolerance * batch.num_rows))
            yield pa.record_batch(
                {"barcode": [None], "scans": [batch.num_rows]},
                schema=batch_counts.schema,
            )

    reads = Warehouse(spark, source, settings).table("erp_tag_reads")
    scans = reads.filter(isnotnull("barcode")).select("barcode")
    # The null-barcode row holds the total scan count, so the log is read only once.
    estimates, total = materialize_counted(
        scans.mapInArrow(count_frequent_tags, "barcode string, scans long")
        .groupBy("barcode")
        .agg(F.sum("scans").alias("scans_estimate")),
        F.max("scans_estimate"),
    )
    heavy_hitters = estimates.filter(
        isnotnull("barcode") & (col("scans_estimate") > total * tolerance)
    )
    return heavy_hitters.withColumn("total_scans", lit(total).cast("long"))
