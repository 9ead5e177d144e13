"""Key uniqueness and referential integrity checks, since the ERP declares no key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from stockweave.functions.aggregates import sum_where
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source

# Columns that the sync assumes uniquely identify a row in each table.
CANDIDATE_KEYS = {
    "erp_tags": ["company", "barcode"],
    "erp_production_moves": ["company", "production_order", "phase"],
    "erp_tag_epcs": ["barcode"],
    "erp_suggestion_lines": ["company", "order_id", "sku"],
    "warehouse_tags": ["ledger", "barcode"],
    "tag_queue": ["barcode"],
    "pick_queue": ["order_id"],
    "order_lines": ["order_id", "sku"],
}


def audit_source_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each table's candidate key for nulls, duplicates and conflicting duplicates.

    Rows with a null key column are counted in ``null_key_rows`` and excluded from per-key metrics.
    """
    warehouse = Warehouse(spark, source, settings)
    audits = (
        _audit_key(name, warehouse.table(name), keys)
        for name, keys in CANDIDATE_KEYS.items()
    )
    return reduce(DataFrame.union, audits).fillna(0)


def audit_references(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orphaned foreign key values in the sync's lookups, so master data can be repaired.

    Each check is named ``<child>_<parent>``. ``row_count`` is the number of child rows that
    reference the missing value.
    """
    warehouse = Warehouse(spark, source, settings)

    def master_codes(kind: str) -> DataFrame:
        return warehouse.master(kind, code="code")

    def column_values(table: str, column: str) -> DataFrame:
        return warehouse.ours(table).select(column)

    suggestion_order_ids = column_values("erp_suggestions", "order_id")
    checks = {
        "tag_item": (column_values("erp_tags", "sku"), master_codes("item")),
        "tag_variant": (column_values("erp_tags", "sku"), master_codes("variant")),
        "variant_size": (
            warehouse.master("variant", size_code="size_code"),
            master_codes("size"),
        ),
        "order_customer": (
            column_values("erp_orders", "customer_id"),
            master_codes("customer"),
        ),
        "order_rep": (column_values("erp_orders", "rep_id"), master_codes("rep")),
        "suggestion_order": (
            suggestion_order_ids,
            column_values("erp_orders", "order_id"),
        ),
        "line_suggestion": (
            column_values("erp_suggestion_lines", "order_id"),
            suggestion_order_ids,
        ),
        "read_tag": (
            column_values("erp_tag_reads", "barcode"),
            column_values("erp_tags", "barcode"),
        ),
    }
    return reduce(
        DataFrame.union,
        (_find_orphan_references(name, *dfs) for name, dfs in checks.items()),
    )


def _audit_key(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A key's rows are identical if and only if min equals max, which takes only one shuffle.
    non_key_values = struct(*(column for column in df.columns if column not in keys))
    key_stats = df.groupBy(*keys).agg(
        count("*").alias("copies"),
        (F.min(non_key_values) != F.max(non_key_values)).alias("conflicts"),
    )
    is_key_non_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in keys))
    rows_per_key = col("copies")
    return key_stats.select(
        lit(table_name).alias("table_name"),
        F.sum(rows_per_key).alias("row_count"),
        sum_where(~is_key_non_null, rows_per_key).alias("null_key_rows"),
        count_if(is_key_non_null).alias("distinct_keys"),
        count_if(is_key_non_null & (rows_per_key > 1)).alias("repeated_keys"),
        count_if(is_key_non_null & col("conflicts")).alias("conflicting_keys"),
        F.max(when(is_key_non_null, rows_per_key)).alias("max_rows_per_key"),
    )


def _find_orphan_references(
    check_name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    return (
        child_df.toDF("missing_value")
        .filter(isnotnull("missing_value"))
        .groupBy("missing_value")
        .agg(count("*").alias("row_count"))
        .join(parent_df.toDF("missing_value").distinct(), "missing_value", "left_anti")
        .select(lit(check_name).alias("check_name"), "*")
    )
