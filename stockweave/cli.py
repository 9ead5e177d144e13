"""Command-line interface."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockweave import jobs
from stockweave.clock import SYNC_INTERVAL, Clock, SetClock, WallClock
from stockweave.plans.lease import Lease
from stockweave.plans.production.moves import load_delivery
from stockweave.plans.shelving.queue import refresh_tags
from stockweave.plans.sync.cycle import run_cycle
from stockweave.plans.sync.databases import (
    refresh_database_tags,
    site_tables,
    sync_database,
)
from stockweave.plans.sync.schedule import run_schedule
from stockweave.plans.tracking.archive import ScanArchive
from stockweave.session import build_session
from stockweave.settings import Settings
from stockweave.sources.database import Database
from stockweave.sources.names import TableName
from stockweave.sources.parquet import ParquetTables, stream_table
from stockweave.sources.retention import RetentionPolicy
from stockweave.sources.schemas import SCHEMAS
from stockweave.sources.store import Store
from stockweave.streaming import queues, scans, stock
from stockweave.streaming.sink import StoreSink

STREAMS = {
    "tag_queue": queues.start_tag_queue,
    "pick_queue": queues.start_pick_queue,
    "order_lines": queues.start_order_lines,
    "epc_pairs": scans.start_epc_pairs,
    "scan_throughput": scans.start_scan_throughput,
    "scan_bursts": scans.start_scan_bursts,
    "bin_balances": stock.start_bin_balances,
    "unshelved_alerts": stock.start_unshelved_alerts,
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name in jobs.__all__:
            print(f"{name:30} {_get_docstring_summary(getattr(jobs, name))}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockweave").setLevel(logging.INFO)
    return (
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
        or 0
    )


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job or report, and write or preview its result."""
    job = getattr(jobs, arguments.job)
    source = ParquetTables(spark, arguments.source)
    options = {}
    if "store" in inspect.signature(job).parameters:
        options["store"] = arguments.store
    elif arguments.store:
        source = ChainMap(Store(spark, arguments.store).snapshot(), source)
    _write_or_show(job(spark, source, _build_settings(arguments), **options), arguments)


def _read_table(spark: SparkSession, arguments: Namespace) -> None:
    """Export or preview a table from the store, such as run_log."""
    _write_or_show(Store(spark, arguments.store).read(arguments.table), arguments)


def _run_sync(spark: SparkSession, arguments: Namespace) -> None:
    """Run one sync cycle, or resume a failed cycle by passing its run time."""
    job = run_cycle(
        spark, arguments.source, _build_settings(arguments), arguments.store
    )
    job.log_rows().orderBy("step_no").show(truncate=False)


def _schedule_sync(spark: SparkSession, arguments: Namespace) -> int:
    """Run sync cycles at an interval."""
    retention_context = nullcontext
    if arguments.retain is not None:
        retention_context = RetentionPolicy(
            Store(spark, arguments.store), arguments.retain
        ).sweeping

    def sync_once(settings: Settings) -> None:
        with retention_context():
            run_cycle(spark, arguments.source, settings, arguments.store)

    return _run_on_schedule(sync_once, arguments)


def _schedule_database_sync(spark: SparkSession, arguments: Namespace) -> int:
    """Sync the ERP database to the warehouse database at an interval."""
    erp_db, warehouse_db = _open_databases(spark, arguments.connections)

    def sync_once(settings: Settings) -> None:
        source = site_tables(erp_db, warehouse_db, settings)
        print(
            json.dumps(sync_database(warehouse_db, source, settings, arguments.exports))
        )

    return _run_on_schedule(sync_once, arguments)


def _refresh_database_tags(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh only the shelving queue in the warehouse database, and print the count and time."""
    (erp_db, warehouse_db), settings = _open_databases(
        spark, arguments.connections
    ), _build_settings(arguments)
    result = refresh_database_tags(
        warehouse_db,
        site_tables(erp_db, warehouse_db, settings),
        settings,
        arguments.exports,
    )
    print(json.dumps(result._asdict()))


def _compact_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Compact fragmented tables, and print the compacted tables and unused folders as JSON."""
    store = Store(spark, arguments.store)
    with Lease(store, "compaction").hold():
        compacted = store.compact(arguments.tables or None)
    print(
        json.dumps(
            {"compacted": compacted, "unused": store.unused_folders(arguments.min_age)}
        )
    )


def _refresh_tags(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh only the shelving queue, and print the count and time as JSON."""
    result = refresh_tags(
        spark, arguments.source, _build_settings(arguments), arguments.store
    )
    print(json.dumps(result._asdict()))


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming query that updates a store table from files arriving in INBOX/<table>."""
    start_query = STREAMS[arguments.stream]
    streams = {
        table: stream_table(
            spark, table, f"{arguments.inbox}/{table}", arguments.files_per_batch
        )
        for table in inspect.signature(start_query).parameters
        if table in SCHEMAS
    }
    interval = None if arguments.once else arguments.interval
    store = Store(spark, arguments.store)
    sink = StoreSink(
        store,
        arguments.source,
        _build_settings(arguments),
        interval,
        _build_clock(arguments),
    )
    start_query(sink, **streams).awaitTermination()


def _archive_scans(spark: SparkSession, arguments: Namespace) -> None:
    """Load Parquet batches of tag scans into an archive."""
    archive = ScanArchive(spark, arguments.archive)
    for batch_path in arguments.deliveries:
        archive.load(batch_path)


def _load_moves(spark: SparkSession, arguments: Namespace) -> None:
    """Load a CSV batch of production bookings, and print row counts by outcome as JSON."""
    print(json.dumps(load_delivery(Store(spark, arguments.store), arguments.delivery)))


def _open_databases(spark: SparkSession, connections_path: Path) -> Iterator[Database]:
    for role in ("erp", "warehouse"):
        db_config = json.loads(connections_path.read_text())[role]
        table_names = {
            table: TableName(**name)
            for table, name in db_config.pop("names", {}).items()
        }
        yield Database(spark, names=table_names, **db_config)


def _run_on_schedule(
    cycle_fn: Callable[[Settings], object], arguments: Namespace
) -> int:
    settings = _build_settings(arguments)
    schedule_args = (arguments.interval, arguments.cycles, _build_clock(arguments))
    outcomes = run_schedule(
        lambda run_time: cycle_fn(settings.at(run_time)), *schedule_args
    )
    failure_count = sum(outcome.error is not None for outcome in outcomes)
    return 1 if failure_count else 0


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show()


def _build_clock(arguments: Namespace) -> Clock:
    return SetClock(arguments.run_time) if arguments.run_time else WallClock()


def _build_settings(arguments: Namespace) -> Settings:
    overrides = json.loads(arguments.settings.read_text()) if arguments.settings else {}
    return Settings(run_time=_build_clock(arguments).now(), **overrides)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    settings_parser = ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings", type=Path, help="JSON file of settings to override"
    )
    settings_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time with zone; default: now",
    )
    source_parser = ArgumentParser(add_help=False, parents=[settings_parser])
    source_parser.add_argument(
        "--source", required=True, help="folder of <table>.parquet datasets"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument("--output", help="new Parquet folder for the result")
    store_parser = ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder of the work tables"
    )
    interval_parser = ArgumentParser(add_help=False)
    interval_parser.add_argument(
        "--interval", type=_parse_seconds, default=SYNC_INTERVAL, metavar="SECONDS"
    )
    schedule_parser = ArgumentParser(add_help=False, parents=[interval_parser])
    schedule_parser.add_argument("--cycles", type=int, help="default: endless")
    database_parser = ArgumentParser(add_help=False, parents=[settings_parser])
    database_parser.add_argument(
        "--connections",
        type=Path,
        required=True,
        help="JSON file that describes both databases",
    )
    database_parser.add_argument(
        "--exports", help="folder for the CSV export of the new tags"
    )

    parser = ArgumentParser(prog="stockweave")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the jobs and reports.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_job, source_parser, output_parser)
    run_parser.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run_parser.add_argument(
        "--store", help="folder of the work tables; default: a throwaway copy"
    )
    add_command("read", _read_table, store_parser, output_parser).add_argument("table")

    add_command("sync", _run_sync, source_parser, store_parser)
    add_command("refresh-tags", _refresh_tags, source_parser, store_parser)
    add_command(
        "schedule", _schedule_sync, source_parser, store_parser, schedule_parser
    ).add_argument(
        "--retain",
        type=_parse_seconds,
        metavar="SECONDS",
        help="remove the table versions that this run wrote, that long after they are superseded",
    )
    add_command(
        "schedule-databases", _schedule_database_sync, database_parser, schedule_parser
    )
    add_command("refresh-database-tags", _refresh_database_tags, database_parser)

    compact_parser = add_command("compact", _compact_tables, store_parser)
    compact_parser.add_argument("tables", nargs="*", help="default: all")
    compact_parser.add_argument(
        "--min-age", type=_parse_seconds, default=timedelta(days=1), metavar="SECONDS"
    )

    stream_parser = add_command(
        "stream", _run_stream, source_parser, store_parser, interval_parser
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the input is done"
    )

    archive_parser = add_command("archive-scans", _archive_scans)
    archive_parser.add_argument("--archive", required=True)
    archive_parser.add_argument("deliveries", nargs="+")
    add_command("load-moves", _load_moves, store_parser).add_argument("delivery")
    return parser
