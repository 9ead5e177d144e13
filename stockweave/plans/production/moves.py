"""Load and validate the ERP's production bookings, whose piece counts arrive as free text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from stockweave.functions.codes import piece_count
from stockweave.plans.job import format_counts
from stockweave.sources.csv import read_csv
from stockweave.sources.schemas import SCHEMAS
from stockweave.sources.scratch import materialize, scratch_scope
from stockweave.sources.store import Store

log = logging.getLogger(__name__)

LOADED = "production_moves"
QUARANTINE = "production_moves_quarantine"
VALIDATION_STATUSES = ("ok", "defaulted", "rejected")


def load_delivery(store: Store, delivery_path: str) -> dict[str, int]:
    """Load a full CSV extract of bookings and return the row count per validation status.

    Valid rows overwrite ``production_moves``. Rejected rows keep their raw piece count and
    overwrite ``production_moves_quarantine``. The files are parsed once, and an invalid piece
    count never fails the load.
    """
    spark = store.spark
    with scratch_scope(spark), store.change() as txn:
        raw_moves = read_csv(spark, delivery_path, SCHEMAS["erp_production_moves"])
        moves = materialize(validate_moves(raw_moves))
        is_rejected = col("verdict") == "rejected"
        txn.replace(LOADED, moves.filter(~is_rejected))
        txn.replace(QUARANTINE, moves.filter(is_rejected))
        counts = dict.fromkeys(VALIDATION_STATUSES, 0) | dict(
            moves.groupBy("verdict").count().collect()
        )
        txn.marks[LOADED] = {"delivery": delivery_path, **counts}
    log.info("loaded %s: %s", delivery_path, format_counts(counts))
    return counts


def read_last_delivery(store: Store) -> DataFrame:
    """Return the loaded and quarantined rows of the last delivery, with their validation status."""
    tables = store.snapshot()
    return tables[LOADED].unionByName(tables[QUARANTINE])


def validate_moves(moves: DataFrame) -> DataFrame:
    """Parse piece counts and flag each row as ``ok``, ``defaulted`` (blank to 0) or ``rejected``."""
    is_blank = coalesce(trim("pieces"), lit("")) == ""
    parsed_count = piece_count("pieces")
    status = (
        when(is_blank, "defaulted")
        .when(parsed_count.isNotNull(), "ok")
        .otherwise("rejected")
    )
    return moves.select(
        "production_order",
        "company",
        "phase",
        "moved_at",
        col("pieces").alias("raw_pieces"),
        when(is_blank, 0).otherwise(parsed_count).alias("piece_count"),
        status.alias("verdict"),
    )
