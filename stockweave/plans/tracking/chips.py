"""Mappings between barcodes and RFID chips, and data quality checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    nullif,
    size,
)

from stockweave.functions.aggregates import sorted_set
from stockweave.functions.codes import extract_epc_serial
from stockweave.operators.components import connected_components
from stockweave.operators.joins import skew_join, replicate_rows
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source


def epc_reads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each packing or stock-entry scan of a current lot to each RFID id of its tag.

    All scans of a tag produce the same output, so they are pre-aggregated to a count and the rows
    are replicated after the join.
    """
    warehouse = Warehouse(spark, source, settings)
    scan_counts = warehouse.chip_scans().groupBy("barcode").count()
    pairs = skew_join(warehouse.table("erp_tag_epcs"), scan_counts, "barcode")
    return replicate_rows(pairs, "count").select("epc_id", "barcode")


def epc_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tags with multiple chips, chips shared by multiple tags, and ids without a serial.

    ``problem`` is ``many_chips``, ``shared_chip`` or ``no_serial``, and ``subject`` is the barcode,
    serial or id, respectively. ``related`` lists the serials or barcodes involved.
    """
    links = _read_epc_links(Warehouse(spark, source, settings))

    def find_conflicts(problem: str, key_col: str, value_col: str) -> DataFrame:
        return (
            links.dropna()
            .groupBy(col(key_col).alias("subject"))
            .agg(sorted_set(value_col).alias("related"))
            .filter(size("related") > 1)
            .select(lit(problem).alias("problem"), "subject", "related")
        )

    missing_serials = links.filter(isnull("serial")).select(
        lit("no_serial"), "epc_id", array_compact(array("barcode"))
    )
    return (
        find_conflicts("many_chips", "barcode", "serial")
        .union(find_conflicts("shared_chip", "serial", "barcode"))
        .union(missing_serials)
    )


def tag_identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster barcodes connected by shared chips, so each cluster can be relabelled together.

    The cluster id is its smallest barcode. Tags that share no chip are excluded.
    """
    links = (
        _read_epc_links(Warehouse(spark, source, settings))
        .select("barcode", "serial")
        .dropna()
    )
    # Linking a chip's tags to one anchor tag gives the same components as linking all pairs.
    shared_chips = (
        links.groupBy("serial")
        .agg(F.min("barcode").alias("anchor"), count("*").alias("links"))
        .filter(col("links") > 1)
    )
    edges = skew_join(links, shared_chips, "serial").selectExpr(
        "barcode AS a", "anchor AS b"
    )
    members = connected_components(edges, settings.task_rows).toDF(
        "barcode", "component"
    )
    clusters = (
        skew_join(links, members, "barcode")
        .groupBy("component")
        .agg(
            F.min("barcode").alias("cluster_id"),
            count_distinct("barcode").alias("cluster_tags"),
            count_distinct("serial").alias("cluster_chips"),
        )
    )
    return skew_join(members, clusters, "component").drop("component")


def _read_epc_links(warehouse: Warehouse) -> DataFrame:
    serial = nullif(extract_epc_serial("epc_id"), lit(""))
    return warehouse.table("erp_tag_epcs").withColumn("serial", serial)
