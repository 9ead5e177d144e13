"""Job runner that commits each step's work table writes atomically with its run log entry."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import UTC
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockweave.functions.times import timestamp_literal
from stockweave.plans.lease import Lease, StoreLockedError
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import Settings
from stockweave.sources import files
from stockweave.sources.literals import create_literal_df, create_empty_df
from stockweave.sources.manifests import ConcurrentChange
from stockweave.sources.parquet import ParquetTables, Source, open_tables
from stockweave.sources.schemas import INT, LONG, TEXT, TIME, columns, conform_to_schema
from stockweave.sources.scratch import Counted, new_scratch_path, scratch_scope
from stockweave.sources.store import Transaction, Store

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = columns(
    job=TEXT,
    run_at=TIME,
    step_no=INT,
    step=TEXT,
    row_count=LONG,
    outcome=TEXT,
    loaded_at=TEXT,
    message=TEXT,
)


class StepResult(NamedTuple):
    """A step's affected rows, plus the row count, outcome and message for the run log."""

    rows: DataFrame | None
    total: int | None
    outcome: str = "ok"
    message: str | None = None


Step = Callable[[Warehouse, Transaction], Counted | StepResult]


def open_store(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    tables: Sequence[str] = (),
) -> Store:
    """Open the store at ``path`` and initialize any missing ``tables`` from ``source``.

    Without a path, create a temporary working copy in the shared scratch directory. The copy reads
    the source files in place and writes only the changes; the source is never modified.
    """
    store = Store(spark, path or new_scratch_path(spark, "working-copy"))
    if path is None:
        log.info("working on a copy in %s", store.path)
    source_tables = open_tables(spark, source)
    can_link = path is None and isinstance(source_tables, ParquetTables)
    with store.change() as txn:
        for table in tables:
            if table in txn:
                continue
            if can_link and not files.is_partitioned(spark, source_tables.path(table)):
                txn.create(
                    table,
                    source_tables[table].schema,
                    linked_folder=source_tables.path(table),
                )
            else:
                txn.replace(table, conform_to_schema(table, source_tables[table]))
    return store


def format_counts(counts: Mapping[str, object]) -> str:
    """Format counts as comma-separated ``name=count`` pairs for the run log."""
    return ", ".join(f"{name}={count}" for name, count in counts.items())


def build_run_name(job_name: str, settings: Settings) -> str:
    """Return the run identifier shared by all attempts of a job run."""
    return f"{job_name} of {settings.run_time.astimezone(UTC)}"


class Job:
    """A single run of a named job. In its steps, store tables take precedence over the source's."""

    def __init__(
        self,
        name: str,
        warehouse: Warehouse,
        store: str | None,
        output_tables: Sequence[str] = (),
    ) -> None:
        self.name = name
        self.warehouse = warehouse
        self.store = open_store(warehouse.spark, warehouse.tables, store, output_tables)
        self.lease = Lease(
            self.store,
            build_run_name(name, warehouse.settings),
            warehouse.settings.lease_time,
        )

    def run(
        self,
        step_name: str,
        step: Step,
        step_no: int = 1,
        *,
        keep_scratch: bool = False,
    ) -> StepResult:
        """Run a step and commit its writes and log row atomically, or log the error and re-raise.

        Intermediate data is deleted afterwards. Set ``keep_scratch`` if the step returns a
        DataFrame that depends on it.
        """
        scope = nullcontext() if keep_scratch else scratch_scope(self.warehouse.spark)
        try:
            with scope, self.store.change() as txn:
                self.lease.check(txn)
                result = StepResult(*step(self.warehouse.using(txn), txn))
                txn.append(RUN_LOG, self._log_row(step_no, step_name, result))
        except (StoreLockedError, ConcurrentChange):
            # Skip the run log: appending to it would make the concurrent writer's commit fail.
            raise
        except Exception as error:
            self._log_failure(step_no, step_name, error)
            raise
        log.info(
            "%s at %s: %s %s, %s rows %s",
            self.name,
            self.warehouse.settings.loaded_at,
            step_name,
            result.outcome,
            result.total,
            result.message or "",
        )
        return result

    def log_rows(self) -> DataFrame:
        """Return the run log entries for this job and run time, across all attempts."""
        tables = self.store.snapshot()
        if RUN_LOG not in tables:
            return create_empty_df(self.warehouse.spark, RUN_LOG_SCHEMA)
        run_at = timestamp_literal(self.warehouse.settings.run_time)
        return tables[RUN_LOG].filter(
            (col("job") == self.name) & (col("run_at") == run_at)
        )

    def _log_row(self, step_no: int, step_name: str, result: StepResult) -> DataFrame:
        settings = self.warehouse.settings
        step_key = (self.name, settings.run_time, step_no, step_name)
        entry = (
            *step_key,
            result.total,
            result.outcome,
            settings.loaded_at,
            result.message,
        )
        return create_literal_df(self.warehouse.spark, [entry], RUN_LOG_SCHEMA)

    def _log_failure(self, step_no: int, step_name: str, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}"
        log.error("%s: %s failed: %s", self.name, step_name, message)
        failure_row = self._log_row(
            step_no, step_name, StepResult(None, None, "failed", message)
        )
        try:
            with self.store.change() as txn:
                txn.append(RUN_LOG, failure_row)
        except Exception:
            log.exception(
                "%s: the failure could not be added to the run log", self.name
            )
