"""Incrementally maintained views of the scan log."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    transform,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockweave.functions.codes import extract_epc_serial
from stockweave.functions.times import HOUR, floor_time, shift_time, to_utc_date
from stockweave.operators.joins import (
    anti_join,
    repartition_by_row_count,
    semi_join,
    left_join,
    prefilter_by_key_hash,
)
from stockweave.operators.sessions import sessionize
from stockweave.plans.warehouse import Warehouse
from stockweave.sources.history import ScanHistory
from stockweave.sources.schemas import INT, LONG, SCHEMAS, TEXT, TIME, columns
from stockweave.sources.scratch import materialize
from stockweave.sources.store import Transaction
from stockweave.streaming.sink import StoreSink, read_matching_rows

SCAN_THROUGHPUT = "scan_throughput"
SCAN_BURSTS = "scan_bursts"
EPC_PAIRS = "epc_pairs"
_SCANNED_TAGS = "scanned_tags"
_PENDING_CHIPS = "waiting_chips"

_READER_KEY = ["barcode", "transaction_code"]
_BURST_KEY = [*_READER_KEY, "started_at"]


def start_scan_throughput(sink: StoreSink, erp_tag_reads: DataFrame) -> StreamingQuery:
    """Maintain ``scan_throughput``: scan and distinct tag counts per hour, company and transaction.

    Distinct counts are not additive, so each batch recomputes the affected hours from a
    deduplicated scan history, reading only the date partitions that contain those hours.
    """
    scan_columns = ["barcode", "company", "transaction_code", "read_at"]
    key = ["hour_start", "company", "transaction_code"]
    history = ScanHistory(
        sink.store.spark, f"{sink.folder(SCAN_THROUGHPUT)}/history", scan_columns
    )

    def add_hour_start(scans: DataFrame) -> DataFrame:
        return scans.withColumn("hour_start", floor_time("read_at", HOUR))

    def merge_batch(
        batch: DataFrame, _warehouse: Warehouse, change: Transaction
    ) -> None:
        day_scans = history.read(history.add(batch))
        affected_hours = materialize(add_hour_start(batch).select(*key).distinct())
        hour_scans = semi_join(add_hour_start(day_scans), affected_hours, key)
        counts = (
            repartition_by_row_count(hour_scans, day_scans.count(), *key, "barcode")
            .groupBy(*key, "barcode")
            .count()
            .groupBy(*key)
            .agg(F.sum("count").alias("scans"), count("*").alias("tags"))
        )
        change.upsert(SCAN_THROUGHPUT, counts, key)

    schema = columns(
        hour_start=TIME, company=INT, transaction_code=INT, scans=LONG, tags=LONG
    )
    scans = erp_tag_reads.select(*scan_columns).dropna()
    return sink.start(SCAN_THROUGHPUT, scans, merge_batch, {SCAN_THROUGHPUT: schema})


def start_scan_bursts(
    sink: StoreSink, erp_tag_reads: DataFrame, gap: timedelta = timedelta(seconds=60)
) -> StreamingQuery:
    """Maintain ``scan_bursts``: sessions of one tag's consecutive scans at most ``gap`` apart.

    Short bursts are duplicate reads; long ones are tags left next to a reader. A late scan may
    extend a burst or merge two, so each batch re-sessionizes its tags on the affected dates and
    writes only the bursts that changed.
    """
    scan_columns = [*_READER_KEY, "read_at"]
    history = ScanHistory(
        sink.store.spark, f"{sink.folder(SCAN_BURSTS)}/history", scan_columns
    )

    def merge_batch(
        batch: DataFrame, _warehouse: Warehouse, change: Transaction
    ) -> None:
        history.add(batch)
        affected_day = explode(
            _date_range(shift_time("read_at", -gap), shift_time("read_at", gap))
        )
        rows_per_day = dict(
            batch.select(affected_day.alias("day")).groupBy("day").count().collect()
        )
        if not rows_per_day:
            return
        prefilter_by_batch = partial(
            prefilter_by_key_hash,
            other=batch,
            count=sum(rows_per_day.values()),
            on=_READER_KEY,
        )
        batch_days = expr(
            "array(" + ", ".join(f"DATE '{day}'" for day in rows_per_day) + ")"
        )
        burst_days = _date_range("started_at", "ended_at")
        is_affected = arrays_overlap(burst_days, batch_days)
        stored = change.select(
            SCAN_BURSTS, lambda bursts: prefilter_by_batch(bursts.filter(is_affected))
        )
        stored = materialize(stored)

        # Scans on other dates matter only if a stored burst spans both those and an affected date.
        extra_day = explode(array_except(burst_days, batch_days)).alias("read_on")
        extra_keys = stored.filter(size(burst_days) > 1).select(*_READER_KEY, extra_day)
        extra_scans = history.read(
            [day for (day,) in extra_keys.select("read_on").distinct().collect()]
        )
        scans = prefilter_by_batch(history.read(rows_per_day)).union(
            semi_join(extra_scans, extra_keys, extra_keys.columns)
        )

        recomputed = sessionize(
            scans, _READER_KEY, "read_at", gap, scans.count()
        ).filter("events > 1")
        recomputed = recomputed.filter(is_affected).withColumnRenamed("events", "scans")
        change.upsert(
            SCAN_BURSTS,
            _find_changed_bursts(stored, recomputed),
            _BURST_KEY,
            ~col("found"),
        )

    schema = columns(
        barcode=TEXT, transaction_code=INT, started_at=TIME, ended_at=TIME, scans=LONG
    )
    company_scans = sink.warehouse(erp_tag_reads=erp_tag_reads).ours("erp_tag_reads")
    return sink.start(
        SCAN_BURSTS,
        company_scans.select(*scan_columns).dropna(),
        merge_batch,
        {SCAN_BURSTS: schema},
    )


def start_epc_pairs(
    sink: StoreSink, erp_tag_reads: DataFrame, erp_tag_epcs: DataFrame
) -> StreamingQuery:
    """Maintain ``epc_pairs``: RFID registrations whose tag has been confirmed by a scan.

    The two events may arrive in either order, with unbounded delay. State holds only confirmed
    barcodes and pending registrations, not raw scans, since a stray tag can produce millions.
    """
    scans = sink.warehouse(erp_tag_reads=erp_tag_reads).chip_scans().select("barcode")
    events = erp_tag_epcs.unionByName(scans, allowMissingColumns=True)
    table_schemas = {
        EPC_PAIRS: columns(epc_id=TEXT, barcode=TEXT, epc=TEXT),
        _SCANNED_TAGS: columns(barcode=TEXT),
        _PENDING_CHIPS: SCHEMAS["erp_tag_epcs"],
    }
    return sink.start(
        EPC_PAIRS, events.filter(isnotnull("barcode")), _merge_pairs, table_schemas
    )


def _date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of the UTC dates from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(to_utc_date(start)), unix_date(to_utc_date(end)))
    return transform(epoch_days, date_from_unix_date)


def _find_changed_bursts(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return new, extended and removed (``found`` is false) bursts. Bursts never shrink."""
    return (
        stored.withColumn("found", lit(False))
        .unionByName(recomputed.withColumn("found", lit(True)))
        .groupBy(*_BURST_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("ended_at", "scans", "found")),
            F.max(when(~col("found"), col("scans"))).alias("stored_scans"),
        )
        .filter("NOT found OR scans IS DISTINCT FROM stored_scans")
        .drop("stored_scans")
    )


def _merge_pairs(batch: DataFrame, _warehouse: Warehouse, change: Transaction) -> None:
    is_scan = isnull("epc_id")
    previously_scanned = read_matching_rows(change, _SCANNED_TAGS, batch, "barcode")
    scanned_barcodes = batch.filter(is_scan).select("barcode").distinct()
    new_barcodes = anti_join(scanned_barcodes, previously_scanned, "barcode")
    newly_scanned = change.append(_SCANNED_TAGS, new_barcodes).rows

    confirmed = previously_scanned.union(newly_scanned).withColumn(
        "confirmed", lit(True)
    )
    matched_pending = read_matching_rows(
        change, _PENDING_CHIPS, newly_scanned, "barcode"
    )
    chips = left_join(
        batch.filter(~is_scan).unionByName(matched_pending).distinct(),
        confirmed,
        "barcode",
    )
    written_chips, _ = change.upsert(
        _PENDING_CHIPS, chips, ["epc_id"], delete_where=col("confirmed")
    )
    pairs = (
        written_chips.filter("confirmed")
        .drop("confirmed")
        .withColumn("epc", extract_epc_serial("epc_id"))
    )
    change.upsert(EPC_PAIRS, pairs, ["epc_id"])
