"""Shared business definitions for the warehouse, such as stock, demand and open orders."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_and,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
)

from stockweave.functions.codes import is_shelf_address, piece_count
from stockweave.operators.joins import anti_join, semi_join, left_join, skew_join
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source, open_tables
from stockweave.sources.schemas import conform_to_schema

# Values of the ledger column in warehouse_tags.
SHELF, STOCKTAKE = "shelf", "stocktake"


def order_sort_columns() -> list[Column]:
    """Return the sort columns that put queued orders in fulfilment order."""
    return [asc_nulls_last("generated_on"), asc("order_id")]


def line_sort_columns() -> list[Column]:
    """Return the sort columns that put a SKU's order lines in fulfilment order."""
    return [*order_sort_columns(), asc("line_id")]


def line_sort_key() -> Column:
    """Return a struct sort key with the same ordering as :func:`line_sort_columns`."""
    return struct(isnull("generated_on"), "generated_on", "order_id", "line_id")


class Warehouse:
    """Lazy views of the ERP tables and the work tables, shared by all jobs."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.tables = open_tables(spark, source)

    def using(self, overrides: Mapping[str, DataFrame]) -> Warehouse:
        """Return a copy with some tables overridden, for example from a store or a stream."""
        return Warehouse(self.spark, ChainMap(overrides, self.tables), self.settings)

    def table(self, name: str) -> DataFrame:
        """Return an unfiltered table, validated against its declared schema."""
        return conform_to_schema(name, self.tables[name])

    def ours(self, name: str) -> DataFrame:
        """Return an ERP table filtered to the configured company."""
        return (
            self.table(name)
            .filter(col("company") == self.settings.company)
            .drop("company")
        )

    def master(self, kind: str, **aliases: str) -> DataFrame:
        """Return one master data record per code, selecting columns as ``new_name="column"``."""
        company = (
            self.settings.shared_company if kind == "item" else self.settings.company
        )
        return (
            self.table("erp_masters")
            .filter((col("kind") == kind) & (col("company") == company))
            .selectExpr(*(f"{column} AS {alias}" for alias, column in aliases.items()))
        )

    def variants(self) -> DataFrame:
        """Return each SKU's ``color`` and ``size_label``, keeping SKUs with no matching size."""
        colors = self.master(
            "variant", sku="code", color="color", size_code="size_code"
        )
        sizes = self.master("size", size_code="code", size_label="description")
        return left_join(colors, sizes, "size_code").drop("size_code")

    def stock_tags(self) -> DataFrame:
        """Return the saleable pieces in stock according to the ERP. May contain duplicates."""
        return self.ours("erp_tags").filter(
            (col("stock_nature") == self.settings.saleable_nature)
            & (col("status") == self.settings.in_stock_status)
        )

    def finishing_moves(self) -> DataFrame:
        """Return the production moves in the finishing phase."""
        moves = self.ours("erp_production_moves")
        return moves.filter(col("phase") == self.settings.finishing_phase)

    def production_totals(self) -> DataFrame:
        """Return the maximum valid finished count per production order, or null if it has none."""
        max_pieces = F.max(piece_count("pieces")).alias("production_total")
        return self.finishing_moves().groupBy("production_order").agg(max_pieces)

    def chip_scans(self) -> DataFrame:
        """Return packing and stock-entry scans of current lots, which confirm a tag's RFID chip."""
        year_filters = (col("lot").startswith(year) for year in self.settings.lot_years)
        return self.ours("erp_tag_reads").filter(
            col("transaction_code").isin(*self.settings.epc_transactions)
            & reduce(or_, year_filters, lit(False))
        )

    def stock_entry_scans(self) -> DataFrame:
        """Return the scans of pieces entering the warehouse."""
        reads = self.ours("erp_tag_reads")
        return reads.filter(
            col("transaction_code") == self.settings.stock_entry_transaction
        )

    def ledger(self, name: str) -> DataFrame:
        """Return the bin bookings in the shelf ledger or the current stocktake ledger."""
        return self.table("warehouse_tags").filter(col("ledger") == name)

    def shelved_pieces(self) -> DataFrame:
        """Return each shelved barcode, with ``signed`` true if all its bookings have a user."""
        signed = bool_and(isnotnull("user_name")).alias("signed")
        return self.ledger(SHELF).groupBy("barcode").agg(signed)

    def shelf_balances(self) -> DataFrame:
        """Count shelved ``pieces`` per ``sku`` and ``bin``, including invalid bin addresses."""
        return self.ledger(SHELF).groupBy("sku", "bin").agg(count("*").alias("pieces"))

    def bin_stock(self) -> DataFrame:
        """Return the pickable shelf balances: those with a valid shelf address."""
        return self.shelf_balances().filter(is_shelf_address("bin"))

    def sku_stock(self) -> DataFrame:
        """Count pickable pieces (``stock``) per SKU, omitting SKUs with none."""
        pickable = self.ledger(SHELF).filter(is_shelf_address("bin") & isnotnull("sku"))
        return pickable.groupBy("sku").agg(count("*").alias("stock"))

    def waiting_pieces(self) -> DataFrame:
        """Return the queued pieces (``barcode``, ``sku``) not yet booked into any bin."""
        queued = self.table("tag_queue").select("barcode", "sku").dropna().distinct()
        return anti_join(queued, self.table("warehouse_tags"), "barcode")

    def open_orders(self) -> DataFrame:
        """Return the suggested shipments that are waiting to be picked."""
        return self.ours("erp_suggestions").filter(
            col("status") == self.settings.open_status
        )

    def live_orders(self) -> DataFrame:
        """Return the suggested shipments that are open, or picked but not yet closed."""
        is_live = col("status").isin(*self.settings.live_statuses)
        return self.ours("erp_suggestions").filter(is_live)

    def ordered_lines(self) -> DataFrame:
        """Return all ERP order lines, open or closed, with a SKU and a positive quantity."""
        return self.ours("erp_suggestion_lines").filter(
            "sku IS NOT NULL AND suggested_qty > 0"
        )

    def dated_lines(self) -> DataFrame:
        """Return the ordered lines of dated suggestions, with their date, priority and status."""
        orders = self.ours("erp_suggestions").filter(isnotnull("generated_on"))
        order_details = orders.select("order_id", "generated_on", "priority", "status")
        return skew_join(self.ordered_lines(), order_details, "order_id")

    def outstanding_lines(self) -> DataFrame:
        """Return the stored order lines with a SKU and a positive ``need``."""
        return self.table("order_lines").filter("sku IS NOT NULL AND need > 0")

    def demand(self) -> DataFrame:
        """Return the outstanding lines of queued orders, without join fan-out."""
        return semi_join(self.outstanding_lines(), self.table("pick_queue"), "order_id")

    def dated_demand(self) -> DataFrame:
        """Return demand with each order's earliest queue date, for :func:`line_sort_columns`."""
        earliest_date = F.min("generated_on").alias("generated_on")
        queued_orders = self.table("pick_queue").groupBy("order_id").agg(earliest_date)
        lines = self.outstanding_lines().select("line_id", "order_id", "sku", "need")
        return skew_join(lines, queued_orders, "order_id")
