"""Nightly maintenance of the work tables: cleanup, backfill, archiving and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators.joins import anti_join
from stockweave.plans.demand.lines import merge_lines
from stockweave.plans.job import Job, Step, StepResult
from stockweave.plans.picking.upkeep import remove_closed_orders, update_orders_from_erp
from stockweave.plans.shelving.upkeep import (
    fill_gaps,
    keep_one_row_per_piece,
    remove_stale_tags,
)
from stockweave.plans.sync.cycle import CARRIED_TABLES, HEADLINES, stack_tables
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.schemas import SCHEMAS
from stockweave.sources.scratch import Counted
from stockweave.sources.store import Transaction

LINE_ARCHIVE = "line_archive"

_SUMMARY_COLUMNS = {
    "tag_queue": HEADLINES["tag_queue"],
    "pick_queue": ("order_id", "priority", "string(status)"),
    "order_lines": HEADLINES["order_lines"],
    LINE_ARCHIVE: HEADLINES["order_lines"],
}


def archive_finished_lines(
    warehouse: Warehouse, change: Transaction
) -> Counted | StepResult:
    """Move the lines of orders that are no longer live to the archive table."""
    change.create(LINE_ARCHIVE, SCHEMAS["order_lines"])
    if warehouse.live_orders().isEmpty():
        return StepResult(None, 0, "refused", "the extract holds no live order")
    finished_lines = anti_join(
        warehouse.table("order_lines"), warehouse.live_orders(), "order_id"
    )
    archived = change.upsert(LINE_ARCHIVE, finished_lines, ["line_id"])
    change.delete("order_lines", archived.rows.select("line_id"), ["line_id"])
    # Lines of orders reopened in the ERP are back in the work table, so drop them from the archive.
    reopened_lines = change[LINE_ARCHIVE].join(
        change["order_lines"], "line_id", "left_semi"
    )
    change.delete(LINE_ARCHIVE, reopened_lines.select("line_id"), ["line_id"])
    return archived


STEPS: dict[str, Step] = {
    "stale_tags_purged": remove_stale_tags,
    "tags_backfilled": fill_gaps,
    "tags_kept": keep_one_row_per_piece,
    "orders_purged": remove_closed_orders,
    "orders_refreshed": update_orders_from_erp,
    "lines_merged": merge_lines,
    "lines_archived": archive_finished_lines,
}


def nightly_upkeep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Refresh or purge stale rows in the work tables, and archive the lines of finished orders.

    The job is idempotent and holds the lease, so no sync cycle can run concurrently. Each step is
    logged, and a failure skips the remaining steps. Work tables fragmented by the day's cycles are
    compacted at the end. Returns the rows of the work tables and the archive; order rows include
    their priority and status.
    """
    job = Job(
        "nightly_upkeep", Warehouse(spark, source, settings), store, CARRIED_TABLES
    )
    with job.lease.hold():
        for step_no, (name, step) in enumerate(STEPS.items(), 1):
            job.run(name, step, step_no)
        job.store.compact(_SUMMARY_COLUMNS)
    return stack_tables(job.store.snapshot(), _SUMMARY_COLUMNS)
