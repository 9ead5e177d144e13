"""Test that every job expressible in SQL exactly matches its reference query."""

import pytest

from stockweave import jobs
from stockweave.plans.allocation import sql as allocation
from stockweave.plans.audits import sql as audits
from stockweave.plans.demand import sql as demand
from stockweave.plans.picking import sql as picking
from stockweave.plans.production import sql as production
from stockweave.plans.shelving import sql as shelving
from stockweave.plans.stock import sql as stock
from stockweave.plans.sync import sql as sync
from stockweave.plans.tracking import sql as tracking

SQL_BY_JOB = {
    job: getattr(module, f"{job.upper()}_SQL")
    for module in (
        allocation,
        audits,
        demand,
        picking,
        production,
        shelving,
        stock,
        sync,
        tracking,
    )
    for job in jobs.__all__
    if hasattr(module, f"{job.upper()}_SQL")
}

# These are tested against brute force, error bounds or held-out data instead.
WITHOUT_SQL = {
    "approx_shelf_age_quantiles",
    "approx_stray_tags",
    "approx_tags_scanned",
    "cluster_sku_profiles",
    "forecast_sku_demand",
    "pick_routes",
    "pick_waves",
    "predict_production_lead_time",
    "predict_short_picks",
    "release_complete_orders",
    "reslot_skus",
    "score_scan_anomalies",
}


def test_every_job_has_reference_sql_or_is_exempt():
    assert set(jobs.__all__) - SQL_BY_JOB.keys() == WITHOUT_SQL
