"""Shared subqueries for the ``sql`` modules, which define expected job output in DuckDB SQL.

These reference queries favor readability and assume the default settings. Only the tests run them.
"""

DEMAND_SQL = """
SELECT l.*, q.generated_on
FROM order_lines l
JOIN (SELECT order_id, min(generated_on) AS generated_on FROM pick_queue GROUP BY 1) q
  USING (order_id)
WHERE l.sku IS NOT NULL AND l.need > 0
"""

LINEUP_SQL = f"""
SELECT line_id, order_id, sku, generated_on, need,
       row_number() OVER served AS position, (sum(need) OVER served)::BIGINT AS running_need
FROM ({DEMAND_SQL})
WINDOW served AS (PARTITION BY sku ORDER BY generated_on NULLS LAST, order_id, line_id)
"""

STOCK_SQL = "SELECT * FROM warehouse_tags WHERE ledger = 'shelf' AND contains(bin, '-')"

BIN_STOCK_SQL = f"SELECT sku, bin, count(*) AS pieces FROM ({STOCK_SQL}) GROUP BY ALL"

SKU_STOCK_SQL = (
    f"SELECT sku, count(*) AS stock FROM ({STOCK_SQL}) WHERE sku IS NOT NULL GROUP BY 1"
)

RANKED_BINS_SQL = """
SELECT sku, bin, count(*) AS balance,
       row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, bin NULLS LAST) AS bin_rank
FROM warehouse_tags
WHERE ledger = 'shelf' AND sku IS NOT NULL
GROUP BY sku, bin
"""

WAITING_PIECES_SQL = """
SELECT DISTINCT barcode, sku
FROM tag_queue ANTI JOIN warehouse_tags USING (barcode)
WHERE barcode IS NOT NULL AND sku IS NOT NULL
"""

STOCK_TAGS_SQL = (
    "SELECT * FROM erp_tags WHERE company = 1 AND stock_nature = 5 AND status = 3"
)

SIGNED_BARCODES_SQL = """
SELECT barcode FROM warehouse_tags WHERE ledger = 'shelf'
GROUP BY 1 HAVING count(user_name) = count(*)
"""

STOCKTAKE_SQL = "SELECT * FROM warehouse_tags WHERE ledger = 'stocktake'"

CHIP_SCANS_SQL = """
SELECT * FROM erp_tag_reads
WHERE company = 1 AND transaction_code IN (3500, 501) AND left(lot, 2) IN ('22', '23', '24', '25')
"""

CHIPS_SQL = """
SELECT epc_id, barcode,
       CASE WHEN contains(epc_id, '||') THEN substr(epc_id, strpos(epc_id, '||') + 2) END AS epc
FROM erp_tag_epcs
"""

CHIP_SERIALS_SQL = f"""
SELECT barcode, epc FROM ({CHIPS_SQL}) SEMI JOIN ({CHIP_SCANS_SQL}) USING (barcode)
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY epc_id) = 1
"""

PRODUCTION_TOTALS_SQL = """
SELECT production_order, max(try_cast(trim(pieces, ' ') AS BIGINT)) AS total
FROM erp_production_moves
WHERE company = 1 AND phase = 236 AND regexp_full_match(trim(pieces, ' '), '[0-9]{1,9}')
GROUP BY 1
"""

OPEN_ORDERS_SQL = "SELECT * FROM erp_suggestions WHERE company = 1 AND status = 2"

LIVE_ORDERS_SQL = (
    "SELECT * FROM erp_suggestions WHERE company = 1 AND status IN (2, 3, 5)"
)
