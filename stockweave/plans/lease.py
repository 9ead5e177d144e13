"""Lease-based lock that stops other jobs from writing to the work tables during a sync cycle.

The lease is kept in the store's metadata (``marks``), so acquiring it is an ordinary transaction
and only one of two concurrent attempts succeeds. A background heartbeat renews it regardless of
how long a step takes, and it expires automatically if the holder crashes.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread
from uuid import uuid4

from stockweave.settings import DEFAULTS
from stockweave.sources.store import Transaction, Store

log = logging.getLogger(__name__)

# Renewals update only the expiry key, so they never conflict with steps, which check the holder.
_HOLDER, _EXPIRY = "lease", "lease_until"
_RENEWALS_PER_LEASE = 4


class StoreLockedError(RuntimeError):
    """Raised when another run holds the lease on the work tables."""


@contextmanager
def heartbeat(renew: Callable[[], object], duration: timedelta) -> Iterator[None]:
    """Call ``renew`` in the background several times per ``duration`` until the context exits."""
    stop_event = Event()

    def renew_loop() -> None:
        while duration and not stop_event.wait(
            duration.total_seconds() / _RENEWALS_PER_LEASE
        ):
            try:
                renew()
            except Exception:
                log.exception("the lease could not be renewed")

    thread = Thread(target=renew_loop, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


class Lease:
    """An expiring write lock on a store, owned by a single attempt of the named ``run``."""

    def __init__(
        self, store: Store, run: str, duration: timedelta = DEFAULTS.lease_time
    ) -> None:
        self._store = store
        self._duration = duration
        self._claim = {"run": run, "attempt": uuid4().hex}
        self._is_holding = False

    @contextmanager
    def hold(self) -> Iterator[None]:
        """Acquire the lease and release it when the context exits.

        A restart of the same run takes over the lease immediately. If the previous attempt is
        still running, it is fenced off and can no longer commit.
        """
        with self._store.change() as txn:
            txn.rely_on(_EXPIRY)
            if txn.marks.get(_HOLDER, {}).get("run") != self._claim["run"]:
                self.check(txn)
            txn.marks |= {_HOLDER: self._claim, _EXPIRY: self._expiry()}
        self._is_holding = True
        try:
            with heartbeat(self._renew, self._duration):
                yield
        finally:
            self._is_holding = False
            with self._store.change() as txn:
                if txn.rely_on(_HOLDER) == self._claim:
                    del txn.marks[_HOLDER], txn.marks[_EXPIRY]

    def check(self, txn: Transaction) -> None:
        """Raise :class:`StoreLockedError` unless this attempt is allowed to write.

        If the lease holder changes before ``txn`` commits, the commit fails.
        """
        holder = txn.rely_on(_HOLDER)
        if holder == self._claim:
            return
        if self._is_holding:
            raise StoreLockedError(
                f"{self._claim['run']} has lost its lease on {self._store.path}"
            )
        if holder and txn.marks.get(_EXPIRY, 0) > time.time():
            raise StoreLockedError(f"{self._store.path} is held by {holder['run']}")

    def _renew(self) -> None:
        with self._store.change() as txn:
            self.check(txn)
            txn.marks[_EXPIRY] = self._expiry()

    def _expiry(self) -> float:
        return time.time() + self._duration.total_seconds()
