"""A streaming sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockweave.clock import SYNC_INTERVAL, Clock
from stockweave.operators.joins import semi_join
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.file_columns import translate_schema_errors
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import scratch_scope
from stockweave.sources.store import Transaction, Store

MergeFunction = Callable[[DataFrame, Warehouse, Transaction], None]


def read_matching_rows(
    change: Transaction, table: str, batch: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``batch``.

    Merge functions call this first, so a large table is filtered by a small batch during the scan
    and only matching rows are shuffled.
    """
    return change.select(table, lambda df: semi_join(df, batch, key))


@dataclass(frozen=True)
class StoreSink:
    """The target store, static source tables and trigger settings of a streaming query.

    With an ``interval``, the query runs until stopped; with None, it processes the input available
    at startup and terminates. A ``clock`` gives each batch its own run timestamp.

    No other job can write to a running stream's tables, so the sink compacts them between batches.
    Disable ``compacts`` for a stream that is stopped for maintenance anyway.
    """

    store: Store
    source: Source
    settings: Settings = DEFAULTS
    interval: timedelta | None = SYNC_INTERVAL
    clock: Clock | None = None
    compacts: bool = True

    def warehouse(self, **overrides: DataFrame) -> Warehouse:
        """Return a current view of the source, with ``overrides`` replacing tables by name."""
        settings = self.settings.at(self.clock.now()) if self.clock else self.settings
        return Warehouse(self.store.spark, self.source, settings).using(overrides)

    def folder(self, stream_name: str) -> str:
        """Return the stream's checkpoint and state directory, inside the store it writes to."""
        return f"{self.store.path}/streams/{stream_name}"

    def start(
        self,
        stream_name: str,
        stream: DataFrame,
        merge_fn: MergeFunction,
        tables: Mapping[str, StructType] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Create any missing ``tables``, then start or resume merging micro-batches into them.

        Spark may replay a batch after a failure. The batch ID is committed in the same transaction
        as the batch's writes, so a replay is detected and has no effect.
        """
        marker = f"stream:{stream_name}"
        with self.store.change() as change:
            for table, schema in (tables or {}).items():
                change.create(table, schema)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with translate_schema_errors(), scratch_scope(
                self.store.spark
            ), self.store.change() as change:
                if batch_id == change.marks.get(marker):
                    # Spark commits aggregation state only if the batch is evaluated.
                    batch.write.format("noop").mode("append").save()
                    return
                if batch_id < change.marks.get(marker, 0):
                    raise RuntimeError(
                        f"the checkpoint of {stream_name} is older than its store"
                    )
                merge_fn(batch, self.warehouse().using(change), change)
                change.marks[marker] = batch_id
            if self.compacts:
                self.store.compact(change.tables_written)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        return writer.start(checkpointLocation=f"{self.folder(stream_name)}/checkpoint")
