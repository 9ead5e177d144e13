"""DuckDB reference queries that define the expected output of the stock reports."""

from stockweave.plans.sql import (
    BIN_STOCK_SQL,
    DEMAND_SQL,
    RANKED_BINS_SQL,
    SKU_STOCK_SQL,
    STOCK_TAGS_SQL,
    STOCKTAKE_SQL,
)

RANKED_BIN_STOCK_SQL = f"""
SELECT *, max(bin_rank) OVER () AS max_rank
FROM (
  {RANKED_BINS_SQL}
  UNION ALL
  SELECT DISTINCT sku, bin, 0, NULL FROM warehouse_tags WHERE ledger = 'shelf' AND sku IS NULL
)
"""

PIVOT_RANKED_BINS_SQL = f"""
SELECT line_id, order_id, sku, need,
       coalesce(s.bins, []) AS bins, coalesce(s.balances, []) AS balances
FROM ({DEMAND_SQL})
LEFT JOIN (
  SELECT sku, list(bin ORDER BY bin_rank) AS bins, list(balance ORDER BY bin_rank) AS balances
  FROM ({RANKED_BINS_SQL}) GROUP BY 1
) s USING (sku)
"""

OVERCOMMITTED_BINS_SQL = f"""
SELECT bin, sku, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(need)::BIGINT AS assigned_need, coalesce(pieces, 0) AS balance,
       assigned_need - balance AS excess
FROM ({DEMAND_SQL}) LEFT JOIN ({BIN_STOCK_SQL}) USING (sku, bin)
WHERE contains(bin, '-')
GROUP BY bin, sku, pieces HAVING excess > 0
"""

BIN_CONSOLIDATION_SQL = f"""
WITH placed AS (
  SELECT *, first_value(bin) OVER (PARTITION BY sku ORDER BY pieces DESC, bin) AS to_bin,
         sum(pieces) OVER (PARTITION BY bin) AS in_bin
  FROM ({BIN_STOCK_SQL})
)
SELECT sku, bin AS from_bin, to_bin, pieces,
       sum(pieces) OVER (PARTITION BY bin) = in_bin AS frees_bin
FROM placed ANTI JOIN ({DEMAND_SQL}) USING (sku, bin)
WHERE sku IS NOT NULL AND bin <> to_bin
"""

STOCK_RECONCILIATION_SQL = f"""
WITH barcodes AS (
  SELECT barcode FROM erp_tags UNION SELECT barcode FROM warehouse_tags
  UNION SELECT barcode FROM tag_queue
), shelf AS (
  FROM warehouse_tags WHERE ledger = 'shelf'
), flags AS (
  SELECT barcode,
         EXISTS (FROM ({STOCK_TAGS_SQL}) t WHERE t.barcode = b.barcode) AS in_erp,
         EXISTS (FROM shelf t WHERE t.barcode = b.barcode) AS on_shelf,
         EXISTS (FROM ({STOCKTAKE_SQL}) t WHERE t.barcode = b.barcode) AS in_stocktake,
         EXISTS (FROM tag_queue t WHERE t.barcode = b.barcode) AS queued,
         (SELECT count(DISTINCT bin) FROM shelf t WHERE t.barcode = b.barcode) AS shelf_bins
  FROM barcodes b WHERE barcode IS NOT NULL
)
SELECT *, CASE WHEN in_erp AND NOT (on_shelf OR in_stocktake OR queued) THEN 'unaccounted'
               WHEN NOT in_erp AND (on_shelf OR in_stocktake OR queued) THEN 'not_in_erp'
               WHEN shelf_bins > 1 THEN 'several_bins'
               WHEN queued AND (on_shelf OR in_stocktake) THEN 'still_queued' END AS finding
FROM flags WHERE finding IS NOT NULL
"""

STOCKTAKE_VARIANCE_SQL = f"""
WITH counts AS (
  SELECT bin, sku, count(DISTINCT barcode) AS either,
         count(DISTINCT barcode) FILTER (ledger = 'shelf') AS booked,
         count(DISTINCT barcode) FILTER (ledger = 'stocktake') AS counted
  FROM warehouse_tags
  WHERE barcode IS NOT NULL AND ledger IN ('shelf', 'stocktake')
    AND bin IN (SELECT bin FROM ({STOCKTAKE_SQL}) WHERE barcode IS NOT NULL)
  GROUP BY ALL
)
SELECT bin, sku, booked, counted, either - counted AS missing, either - booked AS surplus
FROM counts
"""

STOCK_COVER_SQL = f"""
WITH needs AS (
  SELECT sku, sum(need)::BIGINT AS needed FROM ({DEMAND_SQL}) GROUP BY 1
), recent AS (
  SELECT sku, sum(suggested_qty)::BIGINT AS ordered
  FROM erp_suggestion_lines JOIN erp_suggestions USING (company, order_id)
  WHERE company = 1 AND suggested_qty > 0
    AND generated_on BETWEEN DATE '2024-01-03' AND DATE '2024-01-30'
  GROUP BY 1
)
SELECT sku, stock, greatest(stock - coalesce(needed, 0), 0) AS free_stock,
       coalesce(ordered, 0) AS recent_pieces, free_stock * 28 / ordered AS cover_days
FROM ({SKU_STOCK_SQL}) LEFT JOIN needs USING (sku) LEFT JOIN recent USING (sku)
"""

BROKEN_SIZE_RUNS_SQL = f"""
WITH sizes AS (
  SELECT t.style_code, v.color, s.description AS label, sum(coalesce(stock, 0)) AS on_shelf
  FROM (SELECT DISTINCT style_code, sku FROM erp_tags WHERE company = 1) t
  JOIN erp_masters v ON v.kind = 'variant' AND v.company = 1 AND v.code = t.sku
  JOIN erp_masters s ON s.kind = 'size' AND s.company = 1 AND s.code = v.size_code
  LEFT JOIN ({SKU_STOCK_SQL}) USING (sku)
  WHERE t.style_code IS NOT NULL AND v.color IS NOT NULL AND s.description IS NOT NULL
  GROUP BY ALL
)
SELECT style_code, color, list(label ORDER BY label) FILTER (on_shelf > 0) AS sizes_present,
       list(label ORDER BY label) FILTER (on_shelf = 0) AS sizes_missing,
       sum(on_shelf)::BIGINT AS pieces
FROM sizes GROUP BY ALL HAVING min(on_shelf) = 0 AND max(on_shelf) > 0
"""

STALE_BIN_ASSIGNMENTS_SQL = f"""
WITH shelves AS ({BIN_STOCK_SQL})
SELECT line_id, order_id, sku, need, bin,
       (SELECT s.bin FROM shelves s WHERE s.sku = d.sku ORDER BY s.pieces DESC, s.bin LIMIT 1)
         AS better_bin
FROM ({DEMAND_SQL}) d ANTI JOIN shelves USING (sku, bin)
WHERE contains(bin, '-')
"""

MISSPELLED_BINS_SQL = """
SELECT bin, upper(trim(bin, ' ')) AS proper_bin, count(*) AS bookings,
       max(scanned_at) AS last_scan,
       first(user_name ORDER BY scanned_at DESC NULLS LAST, user_name NULLS LAST) AS last_user
FROM warehouse_tags WHERE contains(bin, '-') AND bin <> proper_bin
GROUP BY bin
"""

POST_STOCKTAKE_SQL = """
WITH ranked AS (
  SELECT *, coalesce(epoch_us(scanned_at), -9223372036854775807) AS moment,
         row_number() OVER (
           PARTITION BY barcode
           ORDER BY scanned_at DESC NULLS LAST, ledger = 'shelf', bin NULLS LAST, sku NULLS LAST
         ) AS place
  FROM warehouse_tags
  WHERE barcode IS NOT NULL AND (ledger = 'shelf' OR ledger = 'stocktake' AND contains(bin, '-'))
), bookings AS (
  SELECT barcode, first(bin ORDER BY place) AS old_bin, true AS booked
  FROM ranked WHERE ledger = 'shelf' GROUP BY 1
), decided AS (
  SELECT barcode, sku, old_bin, bin,
         CASE WHEN booked IS NULL THEN 'found'
              WHEN ledger = 'stocktake' THEN if(bin = old_bin, 'confirmed', 'moved')
              WHEN EXISTS (FROM ranked c WHERE c.ledger = 'stocktake' AND c.bin = d.bin
                                           AND c.moment >= d.moment) THEN 'missing'
              ELSE 'kept' END AS action
  FROM ranked d LEFT JOIN bookings USING (barcode) WHERE place = 1
)
SELECT * REPLACE (if(action = 'missing', NULL, bin) AS bin) FROM decided
"""
