"""DuckDB reference queries for the expected output of the sync jobs."""

from stockweave.plans.allocation.sql import BIN_ASSIGNMENTS_SQL
from stockweave.plans.demand.sql import (
    DEMAND_SNAPSHOT_SQL,
    INCREMENT_ORDER_LINES_SQL,
    NEW_ORDER_LINES_SQL,
    UPSERT_ORDER_LINES_SQL,
)
from stockweave.plans.picking.sql import (
    PICKING_QUEUE_SQL,
    PURGE_CLOSED_ORDERS_SQL,
    REFRESH_PICK_QUEUE_SQL,
    UNQUEUED_LIVE_ORDERS_SQL,
)
from stockweave.plans.shelving.sql import (
    BEST_QUEUE_ROWS_SQL,
    FILLED_QUEUE_ROWS_SQL,
    PURGE_STALE_TAGS_SQL,
    REPLENISHMENT_QUEUE_SQL,
    SYNCED_TAG_QUEUE_SQL,
)
from stockweave.plans.sql import LIVE_ORDERS_SQL, STOCKTAKE_SQL

SYNCED_PICK_QUEUE_SQL = f"FROM pick_queue UNION ALL FROM ({PICKING_QUEUE_SQL})"

SYNC_CYCLE_SQL = f"""
SELECT 'tag_queue' AS table_name, barcode, NULL::VARCHAR AS order_id, NULL::BIGINT AS line_id,
       sku, epc, production_total AS quantity, queue_status AS detail, loaded_at
FROM ({SYNCED_TAG_QUEUE_SQL})
UNION ALL
SELECT 'pick_queue', NULL, order_id, NULL, NULL, NULL, customer_order_count, order_group, loaded_at
FROM ({SYNCED_PICK_QUEUE_SQL})
UNION ALL
SELECT 'order_lines', NULL, order_id, line_id, sku, NULL, need, bin, loaded_at
FROM ({INCREMENT_ORDER_LINES_SQL})
UNION ALL
SELECT 'demand_snapshot', NULL, order_id, line_id, sku, NULL, need, bin, loaded_at
FROM ({DEMAND_SNAPSHOT_SQL})
"""

_ROWS_OF_STEPS = {
    "tags_added": REPLENISHMENT_QUEUE_SQL,
    "tags_purged": f"""
        FROM (FROM tag_queue UNION ALL FROM ({REPLENISHMENT_QUEUE_SQL}))
        SEMI JOIN ({STOCKTAKE_SQL}) USING (barcode)
    """,
    "snapshot_written": DEMAND_SNAPSHOT_SQL,
    "lines_updated": f"FROM order_lines SEMI JOIN ({BIN_ASSIGNMENTS_SQL}) USING (order_id, sku)",
    "lines_added": NEW_ORDER_LINES_SQL,
    "orders_missing": UNQUEUED_LIVE_ORDERS_SQL,
    "orders_added": PICKING_QUEUE_SQL,
}

SYNC_RUN_REPORT_SQL = "UNION ALL".join(f"""
    SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS row_count, 'ok' AS outcome,
           '31/01/2024 08:05' AS loaded_at
    FROM ({query})
    """ for step_no, (step, query) in enumerate(_ROWS_OF_STEPS.items(), 1))

SYNC_RESTART_SQL = f"""
SELECT names.table_name, count(synced.table_name) AS row_count,
       count(DISTINCT CASE names.table_name WHEN 'tag_queue' THEN barcode
                                            WHEN 'pick_queue' THEN order_id
                                            ELSE line_id::VARCHAR END) AS key_count,
       count(*) FILTER (loaded_at = '31/01/2024 08:05') AS rows_of_run
FROM (VALUES ('tag_queue'), ('pick_queue'), ('order_lines'), ('demand_snapshot')) names (table_name)
LEFT JOIN ({SYNC_CYCLE_SQL}) synced ON synced.table_name = names.table_name
GROUP BY 1
"""

# The inner CTEs shadow the input tables, so the second cycle reads the first cycle's output.
SYNC_SCHEDULED_CYCLES_SQL = f"""
WITH first_lines AS MATERIALIZED ({INCREMENT_ORDER_LINES_SQL}),
     first_queue AS MATERIALIZED ({SYNCED_PICK_QUEUE_SQL})
SELECT * FROM (
  WITH order_lines AS (FROM first_lines), pick_queue AS (FROM first_queue)
  SELECT * FROM ({INCREMENT_ORDER_LINES_SQL})
)
"""

NIGHTLY_UPKEEP_SQL = f"""
WITH fresh AS MATERIALIZED (FROM tag_queue ANTI JOIN ({PURGE_STALE_TAGS_SQL}) USING (barcode)),
     filled AS MATERIALIZED (WITH tag_queue AS (FROM fresh) FROM ({FILLED_QUEUE_ROWS_SQL})),
     tags AS (WITH tag_queue AS (FROM filled) FROM ({BEST_QUEUE_ROWS_SQL})),
     unclosed AS MATERIALIZED ({PURGE_CLOSED_ORDERS_SQL}),
     queued AS (WITH pick_queue AS (FROM unclosed) FROM ({REFRESH_PICK_QUEUE_SQL})),
     live_ids AS (SELECT order_id FROM ({LIVE_ORDERS_SQL}))
SELECT 'tag_queue' AS table_name, barcode, NULL::VARCHAR AS order_id, NULL::BIGINT AS line_id,
       sku, epc, production_total AS quantity, queue_status AS detail, loaded_at
FROM tags
UNION ALL
SELECT 'pick_queue', NULL, order_id, NULL, NULL, NULL, priority, status::VARCHAR, loaded_at
FROM queued
UNION ALL
SELECT if(order_id IN (FROM live_ids) OR NOT EXISTS (FROM live_ids), 'order_lines', 'line_archive'),
       NULL, order_id, line_id, sku, NULL, need, bin, loaded_at
FROM ({UPSERT_ORDER_LINES_SQL}) WHERE action <> 'deleted'
"""
