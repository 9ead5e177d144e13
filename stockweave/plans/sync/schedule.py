"""Run the sync cycle at a fixed interval."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockweave.clock import SYNC_INTERVAL, Clock, SetClock, WallClock
from stockweave.plans.job import open_store
from stockweave.plans.sync.cycle import CARRIED_TABLES, run_cycle
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source

log = logging.getLogger(__name__)


class CycleOutcome(NamedTuple):
    """The run time of a cycle and the exception it raised, if any."""

    run_time: datetime
    error: Exception | None


def run_schedule(
    cycle_fn: Callable[[datetime], object],
    interval: timedelta = SYNC_INTERVAL,
    cycles: int | None = None,
    clock: Clock | None = None,
) -> Iterator[CycleOutcome]:
    """Call ``cycle_fn`` with its run time every ``interval``, indefinitely or ``cycles`` times.

    Yields an outcome after each cycle. A cycle that overruns delays the next rather than
    overlapping it, and a failed cycle is reported without stopping the schedule.
    """
    clock = clock or WallClock()
    next_run_time = clock.now()
    for _ in count() if cycles is None else range(cycles):
        clock.wait_until(next_run_time)
        run_time, failure = clock.now(), None
        next_run_time = run_time + interval
        try:
            cycle_fn(run_time)
        except Exception as error:
            log.exception("the sync cycle of %s failed", run_time)
            failure = error
        yield CycleOutcome(run_time, failure)


def sync_scheduled_cycles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    cycles: int = 2,
) -> DataFrame:
    """Run cycles on a simulated clock starting at the run time, and return the order lines.

    A new order needs two cycles to be assigned bins: the first queues it and the second allocates.
    Each cycle re-reads the source and the store. Errors are raised after all cycles have run.
    """
    work_store = open_store(spark, source, store, CARRIED_TABLES)
    outcomes = run_schedule(
        lambda run_time: run_cycle(
            spark, source, settings.at(run_time), work_store.path
        ),
        cycles=cycles,
        clock=SetClock(settings.run_time),
    )
    errors = [outcome.error for outcome in outcomes if outcome.error]
    if errors:
        raise ExceptionGroup("sync cycles failed", errors)
    return work_store.read("order_lines")
