"""DuckDB reference queries that define the expected output of the shelving jobs."""

from stockweave.plans.sql import (
    BIN_STOCK_SQL,
    CHIP_SERIALS_SQL,
    LINEUP_SQL,
    PRODUCTION_TOTALS_SQL,
    SIGNED_BARCODES_SQL,
    SKU_STOCK_SQL,
    STOCK_TAGS_SQL,
    STOCKTAKE_SQL,
    WAITING_PIECES_SQL,
)

TAG_CATALOG_SQL = f"""
SELECT t.barcode, t.stock_nature, t.style_code, t.sku, i.description, t.production_order,
       v.color, s.description AS size_label
FROM ({STOCK_TAGS_SQL}) t
LEFT JOIN erp_masters i ON i.kind = 'item' AND i.company = 0 AND i.code = t.sku
LEFT JOIN erp_masters v ON v.kind = 'variant' AND v.company = 1 AND v.code = t.sku
LEFT JOIN erp_masters s ON s.kind = 'size' AND s.company = 1 AND s.code = v.size_code
"""

REPLENISHMENT_QUEUE_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT * FROM ({TAG_CATALOG_SQL})
  ANTI JOIN ({SIGNED_BARCODES_SQL}) USING (barcode)
  ANTI JOIN (SELECT barcode FROM tag_queue GROUP BY 1 HAVING count(queue_status) = count(*))
    USING (barcode)
), claims AS (
  SELECT barcode, min(user_name) AS user_name FROM tag_queue WHERE queue_status IS NULL GROUP BY 1
)
SELECT barcode, stock_nature::VARCHAR AS stock_nature, style_code, sku, description,
       production_order, color, size_label, coalesce(total, 0) AS production_total, user_name,
       if(user_name IS NULL, 'Reposição não Iniciada', 'Reposto') AS queue_status,
       epc, '31/01/2024 08:05' AS loaded_at
FROM pieces
LEFT JOIN claims USING (barcode)
LEFT JOIN ({CHIP_SERIALS_SQL}) USING (barcode)
LEFT JOIN ({PRODUCTION_TOTALS_SQL}) USING (production_order)
"""

REFRESH_TAGS_ON_DEMAND_SQL = f"""
WITH first_request AS ({REPLENISHMENT_QUEUE_SQL}), answers AS (
  SELECT 1 AS request_no, count(*) AS tags_added, '31/01/2024 08:05' AS loaded_at FROM first_request
  UNION ALL
  SELECT 2, count(*), '31/01/2024 08:10' FROM first_request
  WHERE barcode IN (SELECT barcode FROM tag_queue WHERE queue_status IS NULL)
)
SELECT request_no, tags_added,
       ((SELECT count(*) FROM tag_queue) + sum(tags_added) OVER (ORDER BY request_no))::BIGINT
         AS queue_rows,
       loaded_at
FROM answers
"""

EXPORT_TAG_QUEUE_CSV_SQL = "SELECT * FROM tag_queue"

PURGE_INVENTORIED_TAGS_SQL = (
    f"SELECT * FROM tag_queue ANTI JOIN ({STOCKTAKE_SQL}) USING (barcode)"
)

SYNCED_TAG_QUEUE_SQL = f"""
SELECT * FROM (FROM tag_queue UNION ALL FROM ({REPLENISHMENT_QUEUE_SQL}))
ANTI JOIN ({STOCKTAKE_SQL}) USING (barcode)
"""

PURGE_STALE_TAGS_SQL = f"""
SELECT barcode, reason, count(*) AS rows_removed
FROM (
  SELECT barcode,
         CASE WHEN barcode NOT IN (SELECT barcode FROM ({STOCK_TAGS_SQL})) THEN 'not_in_stock'
              WHEN barcode IN ({SIGNED_BARCODES_SQL}) THEN 'shelved' END AS reason
  FROM tag_queue WHERE barcode IS NOT NULL
)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

_TIMED_QUEUE_SQL = """
SELECT *, try_strptime(loaded_at, '%d/%m/%Y %H:%M') AS parsed,
       CASE WHEN strftime(parsed, '%d/%m/%Y %H:%M') = loaded_at THEN parsed END AS load_time
FROM tag_queue WHERE barcode IS NOT NULL
"""

BEST_QUEUE_ROWS_SQL = f"""
SELECT * EXCLUDE (parsed, load_time), count(*) OVER (PARTITION BY barcode) AS copies
FROM ({_TIMED_QUEUE_SQL})
QUALIFY row_number() OVER (
  PARTITION BY barcode
  ORDER BY queue_status IS NULL, load_time DESC NULLS LAST,
           user_name NULLS LAST, queue_status NULLS LAST, loaded_at NULLS LAST,
           epc NULLS LAST, production_total NULLS LAST, sku NULLS LAST) = 1
"""

COMPACT_TAG_QUEUE_SQL = f"""
SELECT barcode, user_name, queue_status, loaded_at, copies FROM ({BEST_QUEUE_ROWS_SQL})
"""

FILLED_QUEUE_ROWS_SQL = f"""
SELECT * EXCLUDE (new_epc, new_total) REPLACE (new_epc AS epc, new_total AS production_total),
       new_epc IS DISTINCT FROM q.epc OR new_total IS DISTINCT FROM q.production_total AS changed
FROM (
  SELECT q.*, coalesce(q.epc, c.epc) AS new_epc,
         if(coalesce(production_total, 0) = 0 AND total IS NOT NULL, total, production_total)
           AS new_total
  FROM tag_queue q
  LEFT JOIN ({CHIP_SERIALS_SQL}) c USING (barcode)
  LEFT JOIN ({PRODUCTION_TOTALS_SQL}) USING (production_order)
) q
"""

BACKFILL_TAG_QUEUE_SQL = f"""
SELECT barcode, production_order, loaded_at, epc, production_total, changed
FROM ({FILLED_QUEUE_ROWS_SQL})
"""

SHELVING_PRIORITY_SQL = f"""
WITH waiting AS (
  SELECT barcode, sku, coalesce(stock, 0) AS stock,
         row_number() OVER (PARTITION BY sku ORDER BY barcode) AS piece_no
  FROM ({WAITING_PIECES_SQL}) LEFT JOIN ({SKU_STOCK_SQL}) USING (sku)
)
SELECT barcode, sku, piece_no, order_id, line_id
FROM waiting JOIN ({LINEUP_SQL}) USING (sku)
WHERE stock + piece_no BETWEEN running_need - need + 1 AND running_need
"""

PUTAWAY_SUGGESTIONS_SQL = f"""
WITH styles AS (
  SELECT sku, min(style_code) AS style_code FROM erp_tags WHERE company = 1 GROUP BY 1
), by_sku AS (
  SELECT sku, bin FROM ({BIN_STOCK_SQL})
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY pieces DESC, bin) = 1
), by_style AS (
  SELECT style_code, bin FROM ({BIN_STOCK_SQL}) JOIN styles USING (sku) GROUP BY style_code, bin
  QUALIFY row_number() OVER (PARTITION BY style_code ORDER BY sum(pieces) DESC, bin) = 1
)
SELECT barcode, sku, coalesce(by_sku.bin, by_style.bin) AS bin,
       CASE WHEN by_sku.bin IS NOT NULL THEN 'sku'
            WHEN by_style.bin IS NOT NULL THEN 'style' ELSE 'none' END AS basis
FROM ({WAITING_PIECES_SQL})
LEFT JOIN by_sku USING (sku)
LEFT JOIN styles USING (sku)
LEFT JOIN by_style USING (style_code)
"""

SHELVING_PROGRESS_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT barcode, production_order,
         CASE WHEN barcode IN (SELECT barcode FROM warehouse_tags WHERE ledger = 'shelf')
                THEN 'shelved'
              WHEN barcode IN (SELECT barcode FROM tag_queue) THEN 'queued'
              ELSE 'unqueued' END AS stage
  FROM ({STOCK_TAGS_SQL}) WHERE production_order <> ''
)
SELECT production_order, coalesce(total, 0) AS production_total, count(*) AS in_stock,
       count(*) FILTER (stage = 'shelved') AS shelved,
       count(*) FILTER (stage = 'queued') AS queued,
       count(*) FILTER (stage = 'unqueued') AS unqueued,
       shelved / in_stock AS shelved_share
FROM pieces LEFT JOIN ({PRODUCTION_TOTALS_SQL}) USING (production_order)
GROUP BY 1, 2
"""

TAG_QUEUE_AGING_SQL = f"""
WITH pieces AS (
  SELECT floor((epoch(TIMESTAMP '2024-01-31 08:05:59') - epoch(min(load_time))) / 604800)::BIGINT
           AS age_weeks,
         count(user_name) > 0 AS is_claimed
  FROM ({_TIMED_QUEUE_SQL}) GROUP BY barcode
)
SELECT age_weeks, count(*) AS tags, count(*) FILTER (is_claimed) AS claimed,
       if(age_weeks IS NULL, NULL, sum(count(*)) OVER (ORDER BY age_weeks DESC NULLS LAST))::BIGINT
         AS tags_at_least
FROM pieces GROUP BY 1
"""

SHELVING_SESSIONS_SQL = """
WITH pauses AS (
  SELECT *, epoch_us(scanned_at)
            - lag(epoch_us(scanned_at)) OVER (PARTITION BY user_name ORDER BY scanned_at) AS pause
  FROM warehouse_tags
  WHERE ledger = 'shelf' AND barcode IS NOT NULL AND scanned_at IS NOT NULL AND user_name <> ''
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000)
            OVER (PARTITION BY user_name ORDER BY scanned_at) AS session_no
  FROM pauses
)
SELECT user_name, min(scanned_at) AS started_at, max(scanned_at) AS ended_at,
       count(DISTINCT barcode) AS pieces, count(DISTINCT bin) AS bins
FROM numbered GROUP BY user_name, session_no
"""

SCAN_TO_SHELF_TIMES_SQL = """
SELECT w.barcode, w.scanned_at, max(r.read_at) AS entered_at,
       (epoch_us(w.scanned_at) - epoch_us(entered_at)) / 1e6 AS wait_seconds
FROM warehouse_tags w
LEFT JOIN (FROM erp_tag_reads WHERE company = 1 AND transaction_code = 3500) r
  ON r.barcode = w.barcode AND r.read_at <= w.scanned_at
WHERE w.ledger = 'shelf' AND w.barcode IS NOT NULL AND w.scanned_at IS NOT NULL
GROUP BY 1, 2
"""

DAILY_SHELVING_BACKLOG_SQL = """
WITH entries AS (
  SELECT barcode, min(read_at) AS entered_at FROM erp_tag_reads
  WHERE company = 1 AND transaction_code = 3500 AND read_at IS NOT NULL
    AND barcode IN (SELECT barcode FROM erp_tags WHERE company = 1)
  GROUP BY 1
), exits AS (
  FROM (
    SELECT barcode, scanned_at AS left_at, 'shelved' AS kind FROM warehouse_tags
    WHERE ledger = 'shelf'
    UNION ALL
    SELECT barcode, read_at, 'dispatched' FROM erp_tag_reads
    WHERE company = 1 AND transaction_code = 720
    UNION ALL
    SELECT barcode, NULL, 'withdrawn' FROM erp_tags WHERE company = 1 AND status IS DISTINCT FROM 3
  )
  QUALIFY row_number() OVER (
    PARTITION BY barcode ORDER BY left_at NULLS LAST, kind = 'withdrawn', kind DESC) = 1
), moments AS (
  SELECT entered_at AS moment, 'entered' AS kind FROM entries
  UNION ALL
  SELECT greatest(entered_at, left_at), kind FROM entries JOIN exits USING (barcode)
), daily AS (
  SELECT make_timestamp(epoch_us(moment))::DATE AS day,
         count(*) FILTER (kind = 'entered') AS entered,
         count(*) FILTER (kind = 'shelved') AS shelved,
         count(*) FILTER (kind = 'dispatched') AS dispatched,
         count(*) FILTER (kind = 'withdrawn') AS withdrawn
  FROM moments GROUP BY 1
)
SELECT *, (sum(entered - shelved - dispatched - withdrawn) OVER (ORDER BY day))::BIGINT AS backlog
FROM daily
"""
