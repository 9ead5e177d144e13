"""Job settings: ERP codes, limits and the run time."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """Configuration for a single job run.

    Jobs never read the wall clock: ages, due dates and load timestamps all derive from
    ``run_time``, so runs are reproducible. The CLI and the scheduler set it to the current time.
    """

    run_time: datetime = datetime(2024, 1, 31, 8, 5, 59, tzinfo=UTC)

    # Companies: the one to process, and the one under which the ERP stores shared items.
    company: int = 1
    shared_company: int = 0

    # Tags: the stock nature of saleable pieces and the status of pieces in stock.
    saleable_nature: int = 5
    in_stock_status: int = 3

    # Production: the phases that open and finish a production order.
    opening_phase: int = 10
    finishing_phase: int = 236

    # Scans: stock entry, dispatch, and the transactions and lot years that confirm an RFID chip.
    stock_entry_transaction: int = 3500
    dispatch_transaction: int = 720
    epc_transactions: tuple[int, ...] = (3500, 501)
    lot_years: tuple[str, ...] = ("22", "23", "24", "25")

    # Suggested shipment statuses: waiting to be picked, not yet closed, and already picked.
    open_status: int = 2
    live_statuses: tuple[int, ...] = (2, 3, 5)
    picked_statuses: tuple[int, ...] = (3, 5, 9)

    # Row limits for the two "latest" reports.
    production_order_horizon: int = 200_000
    order_header_horizon: int = 100_000

    # Maximum rows a task holds in memory for logic that must run sequentially.
    # Affects only how work is partitioned, not the results.
    task_rows: int = 100_000

    # How long a run can go without a heartbeat before another run may take over the work tables.
    lease_seconds: float = 600

    def __post_init__(self) -> None:
        if self.run_time.utcoffset() is None:
            raise ValueError("run_time needs a time zone")
        if self.task_rows < 1:
            raise ValueError("task_rows must be at least 1")

    @property
    def run_date(self) -> date:
        """The UTC date of the run."""
        return self.run_time.astimezone(UTC).date()

    @property
    def loaded_at(self) -> str:
        """The run time as stored in the work tables: a UTC string with minute precision."""
        return self.run_time.astimezone(UTC).strftime("%d/%m/%Y %H:%M")

    @property
    def lease_time(self) -> timedelta:
        """``lease_seconds`` as a ``timedelta``."""
        return timedelta(seconds=self.lease_seconds)

    def at(self, run_time: datetime) -> Settings:
        """Return a copy of these settings with the given ``run_time``."""
        return replace(self, run_time=run_time)


DEFAULTS = Settings()
