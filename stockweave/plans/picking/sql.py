"""DuckDB reference queries that define the expected output of the picking jobs."""

from stockweave.plans.sql import DEMAND_SQL, LIVE_ORDERS_SQL, OPEN_ORDERS_SQL

NAMED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.description AS customer_name, c.city, c.state,
       o.rep_id, r.description AS rep_name, o.invoice_type, o.terms_key
FROM erp_orders o
LEFT JOIN erp_masters c ON c.kind = 'customer' AND c.company = 1 AND c.code = o.customer_id
LEFT JOIN erp_masters r ON r.kind = 'rep' AND r.company = 1 AND r.code = o.rep_id
WHERE o.company = 1
"""

_LABELS_SQL = """
SELECT 'invoice' AS kind, invoice_type_label AS label,
       split_part(invoice_type_label, ' -', 1) AS match_key
FROM erp_orders WHERE company = 1 AND invoice_type_label IS NOT NULL
UNION
SELECT 'terms', terms_label, '1||' || split_part(terms_label, ' -', 1)
FROM erp_orders WHERE company = 1 AND terms_label IS NOT NULL
"""

LATEST_ORDER_HEADERS_SQL = f"""
SELECT row_number() OVER (ORDER BY order_id DESC) AS position, * FROM ({NAMED_ORDERS_SQL})
QUALIFY position <= 100000
"""

ORDER_CODE_LABELS_SQL = f"""
SELECT kind, label, match_key, count(*) OVER (PARTITION BY kind, match_key) AS labels_for_key,
       (SELECT count(*) FROM erp_orders
        WHERE company = 1 AND if(kind = 'invoice', invoice_type, terms_key) = match_key)
         AS order_count
FROM ({_LABELS_SQL})
"""

PICKING_QUEUE_SQL = f"""
WITH code_labels AS ({_LABELS_SQL}), new_orders AS (
  SELECT order_id, generated_on, priority, amount, status, expected_invoice_on, customer_id,
         customer_name, rep_name, city, state, rep_id, invoice_type, terms_key,
         i.label AS invoice_type_label, t.label AS terms_label, '31/01/2024 08:05' AS loaded_at
  FROM ({OPEN_ORDERS_SQL})
  ANTI JOIN pick_queue USING (order_id)
  LEFT JOIN ({NAMED_ORDERS_SQL}) USING (order_id)
  LEFT JOIN code_labels i ON i.kind = 'invoice' AND i.match_key = invoice_type
  LEFT JOIN code_labels t ON t.kind = 'terms' AND t.match_key = terms_key
), by_customer AS (
  SELECT customer_id, count(*) AS customer_order_count,
         string_agg(DISTINCT order_id, '/' ORDER BY order_id) AS order_group
  FROM new_orders GROUP BY 1
)
SELECT * FROM new_orders LEFT JOIN by_customer USING (customer_id)
"""

UNQUEUED_LIVE_ORDERS_SQL = f"""
SELECT order_id, status FROM ({LIVE_ORDERS_SQL}) ANTI JOIN pick_queue USING (order_id)
"""

PURGE_CLOSED_ORDERS_SQL = f"""
WITH live AS ({LIVE_ORDERS_SQL})
SELECT * FROM pick_queue WHERE order_id IN (SELECT order_id FROM live) OR NOT EXISTS (FROM live)
"""

REFRESH_PICK_QUEUE_SQL = """
WITH erp AS (FROM erp_suggestions WHERE company = 1)
SELECT order_id, q.generated_on, e.priority, e.amount, e.status, e.expected_invoice_on, loaded_at,
       (e.priority, e.amount, e.status, e.expected_invoice_on)
         IS DISTINCT FROM (q.priority, q.amount, q.status, q.expected_invoice_on) AS changed
FROM pick_queue q JOIN erp e USING (order_id)
UNION ALL
SELECT order_id, generated_on, priority, amount, status, expected_invoice_on, loaded_at, false
FROM pick_queue ANTI JOIN erp USING (order_id)
"""

REGROUP_PICK_QUEUE_SQL = """
SELECT customer_id, count(*) AS customer_order_count, count(DISTINCT order_id) AS distinct_orders,
       string_agg(DISTINCT order_id, '/' ORDER BY order_id) AS order_group,
       count(DISTINCT pick_queue.order_group) AS former_groups
FROM pick_queue WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY 1
"""

CUSTOMER_PICK_LISTS_SQL = f"""
SELECT list_id, dense_rank() OVER (PARTITION BY list_id ORDER BY bin) AS stop_no, bin, sku,
       sum(need)::BIGINT AS pieces, list(DISTINCT order_id ORDER BY order_id) AS order_ids
FROM ({DEMAND_SQL})
JOIN (SELECT order_id, coalesce(min(order_group), order_id) AS list_id FROM pick_queue GROUP BY 1)
  USING (order_id)
WHERE contains(bin, '-')
GROUP BY list_id, bin, sku
"""
