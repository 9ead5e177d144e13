"""DuckDB reference queries for the expected output of the scan and RFID chip reports."""

from stockweave.plans.sql import CHIP_SCANS_SQL, CHIPS_SQL

EPC_READS_SQL = (
    f"SELECT epc_id, barcode FROM ({CHIP_SCANS_SQL}) JOIN erp_tag_epcs USING (barcode)"
)

_LINKS_SQL = f"""
SELECT DISTINCT barcode, epc FROM ({CHIPS_SQL}) WHERE barcode IS NOT NULL AND epc <> ''
"""

EPC_CONFLICTS_SQL = f"""
SELECT 'many_chips' AS problem, barcode AS subject, list(epc ORDER BY epc) AS related
FROM ({_LINKS_SQL}) GROUP BY barcode HAVING count(*) > 1
UNION ALL
SELECT 'shared_chip', epc, list(barcode ORDER BY barcode)
FROM ({_LINKS_SQL}) GROUP BY epc HAVING count(*) > 1
UNION ALL
SELECT 'no_serial', epc_id, if(barcode IS NULL, [], [barcode])
FROM ({CHIPS_SQL}) WHERE coalesce(epc, '') = ''
"""

TAG_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), ties AS (
  SELECT DISTINCT a.barcode, b.barcode AS other
  FROM links a JOIN links b ON a.epc = b.epc AND a.barcode <> b.barcode
), reachable AS (
  FROM ties
  UNION
  SELECT r.barcode, t.other FROM reachable r JOIN ties t ON t.barcode = r.other
), members AS (
  SELECT barcode, min(other) AS cluster_id FROM reachable GROUP BY 1
), clusters AS (
  SELECT cluster_id, count(DISTINCT barcode) AS cluster_tags, count(DISTINCT epc) AS cluster_chips
  FROM members JOIN links USING (barcode) GROUP BY 1
)
SELECT * FROM members JOIN clusters USING (cluster_id)
"""

TAG_TRACE_SQL = """
WITH visits AS (
  SELECT barcode, transaction_code, count(DISTINCT read_at) AS reads,
         min(read_at) AS arrived, max(read_at) AS departed
  FROM erp_tag_reads WHERE company = 1 AND transaction_code IS NOT NULL AND read_at IS NOT NULL
  GROUP BY ALL
), histories AS (
  SELECT barcode, sum(reads)::BIGINT AS reads, min(arrived) AS first_read,
         max(departed) AS last_read,
         list(transaction_code ORDER BY arrived, transaction_code) AS stations
  FROM visits GROUP BY 1
), last_bins AS (
  SELECT barcode, bin FROM warehouse_tags WHERE ledger = 'shelf'
  QUALIFY row_number() OVER (
    PARTITION BY barcode ORDER BY scanned_at DESC NULLS LAST, bin NULLS LAST) = 1
)
SELECT barcode, status, coalesce(reads, 0) AS scans, first_read, last_read,
       coalesce(stations, []) AS route, bin
FROM (SELECT DISTINCT barcode, status FROM erp_tags WHERE company = 1)
LEFT JOIN histories USING (barcode)
LEFT JOIN last_bins USING (barcode)
"""
