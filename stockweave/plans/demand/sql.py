"""DuckDB reference queries that define the expected output of the order line jobs."""

from stockweave.plans.allocation.sql import BIN_ASSIGNMENTS_SQL
from stockweave.plans.picking.sql import NAMED_ORDERS_SQL
from stockweave.plans.sql import OPEN_ORDERS_SQL

DEMAND_SNAPSHOT_SQL = f"""
SELECT line_id, order_id, sku, suggested_qty, confirmed_qty, suggested_qty - confirmed_qty AS need,
       '31/01/2024 08:05' AS loaded_at, 'a calcular' AS bin
FROM erp_suggestion_lines JOIN ({OPEN_ORDERS_SQL}) USING (company, order_id)
"""

NEW_ORDER_LINES_SQL = f"""
SELECT * FROM ({DEMAND_SNAPSHOT_SQL}) ANTI JOIN order_lines USING (order_id)
"""

INCREMENT_ORDER_LINES_SQL = f"""
SELECT line_id, order_id, sku, suggested_qty, confirmed_qty, need, loaded_at,
       coalesce(new_bin, bin) AS bin
FROM order_lines LEFT JOIN ({BIN_ASSIGNMENTS_SQL}) USING (order_id, sku)
UNION ALL
{NEW_ORDER_LINES_SQL}
"""

UPSERT_ORDER_LINES_SQL = f"""
WITH erp AS ({DEMAND_SNAPSHOT_SQL}), updated AS (
  SELECT e.* REPLACE (if(e.sku IS NOT DISTINCT FROM l.sku, l.bin, e.bin) AS bin)
  FROM erp e JOIN order_lines l ON l.line_id = e.line_id
  WHERE (e.order_id, e.sku, e.suggested_qty, e.confirmed_qty)
        IS DISTINCT FROM (l.order_id, l.sku, l.suggested_qty, l.confirmed_qty)
)
SELECT *, 'inserted' AS action FROM erp ANTI JOIN order_lines USING (line_id)
UNION ALL
SELECT *, 'updated' FROM updated
UNION ALL
SELECT *, if(line_id NOT IN (SELECT line_id FROM erp)
             AND order_id IN (SELECT order_id FROM ({OPEN_ORDERS_SQL})), 'deleted', 'kept')
FROM order_lines ANTI JOIN updated USING (line_id)
"""

ASSIGNED_LINES_SQL = "SELECT order_id, bin FROM order_lines WHERE contains(bin, '-')"

BACKLOG_ROLLUP_SQL = f"""
WITH backlog AS (
  SELECT state, city, customer_id, coalesce(amount, 0) AS worth,
         expected_invoice_on < DATE '2024-01-31' AS overdue
  FROM ({OPEN_ORDERS_SQL}) LEFT JOIN ({NAMED_ORDERS_SQL}) USING (order_id)
)
SELECT (3 - grouping(state) - grouping(city) - grouping(customer_id))::INTEGER AS depth,
       state, city, customer_id, count(*) AS order_count, sum(worth)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (overdue) AS overdue_orders,
       sum(if(overdue, worth, 0))::DECIMAL(28, 2) AS overdue_amount
FROM backlog GROUP BY ROLLUP (state, city, customer_id) HAVING count(*) > 0
"""

SKU_ABC_CLASSES_SQL = """
WITH totals AS (
  SELECT sku, sum(suggested_qty)::BIGINT AS pieces FROM erp_suggestion_lines
  WHERE company = 1 AND sku IS NOT NULL AND suggested_qty > 0 GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER fastest AS position, sum(pieces) OVER fastest AS through,
         sum(pieces) OVER () AS total
  FROM totals WINDOW fastest AS (ORDER BY pieces DESC, sku)
)
SELECT sku, pieces, position, through / total AS cumulative_share,
       CASE WHEN 5 * (through - pieces) < 4 * total THEN 'A'
            WHEN 20 * (through - pieces) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

_BASKETS_SQL = """
SELECT order_id, sku, count(*) OVER (PARTITION BY order_id) AS skus,
       count(*) OVER (PARTITION BY sku) AS order_count
FROM (SELECT DISTINCT order_id, sku FROM erp_suggestion_lines WHERE company = 1 AND sku IS NOT NULL)
"""

SKU_AFFINITY_SQL = f"""
WITH baskets AS ({_BASKETS_SQL})
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together,
       a.order_count AS orders_a, b.order_count AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY 1, 2, 4, 5 HAVING together >= 3
"""

SIMILAR_ORDERS_SQL = f"""
WITH baskets AS (FROM ({_BASKETS_SQL}) WHERE skus >= 3)
SELECT a.order_id AS order_a, b.order_id AS order_b, count(*) AS shared_skus,
       count(*) / (a.skus + b.skus - count(*)) AS similarity
FROM baskets a JOIN baskets b ON a.sku = b.sku AND a.order_id < b.order_id
GROUP BY a.order_id, b.order_id, a.skus, b.skus
HAVING 5 * count(*) >= 4 * (a.skus + b.skus - count(*))
"""
