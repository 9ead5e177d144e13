"""Tests for sync behavior on reruns, interruptions and store lock contention."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from stockweave.plans.lease import Lease, StoreLockedError
from stockweave.sources.store import Store
from tests.tables import rows


def test_restart_takes_over_lease_and_fences_previous_attempt(spark, store):
    table_store = Store(spark, store)
    first_lease = Lease(table_store, "run")
    with first_lease.hold():
        with Lease(table_store, "run").hold():
            pass
        with pytest.raises(StoreLockedError), table_store.change() as txn:
            first_lease.check(txn)


def test_expired_lease_can_be_acquired_by_next_run(spark, store):
    table_store = Store(spark, store)
    with Lease(table_store, "dead", timedelta(0)).hold(), Lease(
        table_store, "next"
    ).hold():
        assert table_store.snapshot().marks["lease"]["run"] == "next"
    assert not table_store.snapshot().marks
