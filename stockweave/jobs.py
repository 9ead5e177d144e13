"""All batch jobs and reports, re-exported in one namespace.

Each is a function ``(spark, source, settings)`` that returns a DataFrame. Jobs that write also
take ``store``, the directory of the work tables. If it is omitted, they write to a temporary copy.
"""

from stockweave.models.demand_forecast import forecast_sku_demand
from stockweave.models.lead_times import predict_production_lead_time
from stockweave.models.scan_anomalies import score_scan_anomalies
from stockweave.models.short_picks import predict_short_picks
from stockweave.models.sku_profiles import cluster_sku_profiles
from stockweave.plans.allocation.comparison import compare_allocation_rules
from stockweave.plans.allocation.first_fit import allocate_first_fit
from stockweave.plans.allocation.quantities import (
    allocate_quantities,
    demand_positions,
    order_readiness,
    sku_shortages,
)
from stockweave.plans.allocation.release import release_complete_orders
from stockweave.plans.audits.integrity import audit_references, audit_source_keys
from stockweave.plans.demand.reports import (
    backlog_rollup,
    similar_orders,
    sku_abc_classes,
    sku_affinity,
)
from stockweave.plans.picking.lists import customer_pick_lists, pick_waves
from stockweave.plans.picking.routes import pick_routes
from stockweave.plans.picking.upkeep import (
    purge_closed_orders,
    refresh_pick_queue,
    regroup_pick_queue,
)
from stockweave.plans.production.reports import (
    latest_production_orders,
    phase_lead_times,
    production_in_progress,
)
from stockweave.plans.shelving.putaway import putaway_suggestions, shelving_priority
from stockweave.plans.shelving.reports import (
    daily_shelving_backlog,
    scan_to_shelf_times,
    shelving_progress,
    shelving_sessions,
    tag_queue_aging,
)
from stockweave.plans.stock.bins import (
    bin_consolidation,
    overcommitted_bins,
    pivot_ranked_bins,
    ranked_bin_stock,
    stale_bin_assignments,
)
from stockweave.plans.stock.health import (
    approx_shelf_age_quantiles,
    broken_size_runs,
    stock_cover,
)
from stockweave.plans.stock.reconciliation import (
    misspelled_bins,
    stock_reconciliation,
    stocktake_variance,
)
from stockweave.plans.stock.slotting import reslot_skus
from stockweave.plans.stock.stocktake import post_stocktake
from stockweave.plans.sync.nightly import nightly_upkeep
from stockweave.plans.sync.schedule import sync_scheduled_cycles
from stockweave.plans.tracking.chips import (
    epc_conflicts,
    epc_reads,
    tag_identity_clusters,
)
from stockweave.plans.tracking.scans import (
    approx_stray_tags,
    approx_tags_scanned,
    tag_trace,
)

__all__ = [
    "allocate_first_fit",
    "allocate_quantities",
    "approx_shelf_age_quantiles",
    "approx_stray_tags",
    "approx_tags_scanned",
    "audit_references",
    "audit_source_keys",
    "backlog_rollup",
    "bin_consolidation",
    "broken_size_runs",
    "cluster_sku_profiles",
    "compare_allocation_rules",
    "customer_pick_lists",
    "daily_shelving_backlog",
    "demand_positions",
    "epc_conflicts",
    "epc_reads",
    "forecast_sku_demand",
    "latest_production_orders",
    "misspelled_bins",
    "nightly_upkeep",
    "order_readiness",
    "overcommitted_bins",
    "phase_lead_times",
    "pick_routes",
    "pick_waves",
    "pivot_ranked_bins",
    "post_stocktake",
    "predict_production_lead_time",
    "predict_short_picks",
    "production_in_progress",
    "purge_closed_orders",
    "putaway_suggestions",
    "ranked_bin_stock",
    "refresh_pick_queue",
    "regroup_pick_queue",
    "release_complete_orders",
    "reslot_skus",
    "scan_to_shelf_times",
    "score_scan_anomalies",
    "shelving_priority",
    "shelving_progress",
    "shelving_sessions",
    "similar_orders",
    "sku_abc_classes",
    "sku_affinity",
    "sku_shortages",
    "stale_bin_assignments",
    "stock_cover",
    "stock_reconciliation",
    "stocktake_variance",
    "sync_scheduled_cycles",
    "tag_identity_clusters",
    "tag_queue_aging",
    "tag_trace",
]
