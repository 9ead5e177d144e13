"""DuckDB reference queries for the rows each model must score and their non-predicted columns."""

_ORDERED_LINES_SQL = """
SELECT * FROM erp_suggestion_lines LEFT JOIN erp_suggestions USING (company, order_id)
WHERE company = 1 AND sku IS NOT NULL AND suggested_qty > 0
"""

ORDERED_PIECES_SQL = f"""
SELECT sku,
       sum(if(generated_on BETWEEN '2023-12-06' AND '2024-01-02', suggested_qty, 0))::BIGINT
         AS previous_pieces,
       sum(if(generated_on BETWEEN '2024-01-03' AND '2024-01-30', suggested_qty, 0))::BIGINT
         AS actual_pieces
FROM ({_ORDERED_LINES_SQL}) GROUP BY 1 HAVING min(generated_on) < '2024-01-03'
"""

HELD_OUT_PICKS_SQL = f"""
SELECT line_id, order_id, sku, confirmed_qty < suggested_qty AS was_short
FROM ({_ORDERED_LINES_SQL})
WHERE confirmed_qty IS NOT NULL AND status IN (3, 5, 9) AND generated_on >= '2023-11-01'
"""

HELD_OUT_PRODUCTION_SQL = """
SELECT production_order, min(moved_at) FILTER (phase = 10) AS started_at,
       (epoch_us(min(moved_at) FILTER (phase = 236)) - epoch_us(started_at)) / 86400e6
         AS actual_days
FROM erp_production_moves WHERE company = 1
GROUP BY 1 HAVING started_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00'
"""

ORDER_PATTERNS_SQL = f"""
SELECT sku, count(DISTINCT order_id) AS order_count, sum(suggested_qty)::BIGINT AS pieces,
       max(suggested_qty) AS largest_line
FROM ({_ORDERED_LINES_SQL}) GROUP BY 1
"""
