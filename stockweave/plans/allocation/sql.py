"""DuckDB reference queries that define the expected output of the allocation jobs."""

from stockweave.plans.sql import (
    BIN_STOCK_SQL,
    DEMAND_SQL,
    LINEUP_SQL,
    RANKED_BINS_SQL,
    SKU_STOCK_SQL,
    WAITING_PIECES_SQL,
)

ALLOCATE_BINS_SQL = f"""
WITH RECURSIVE ranked_bins AS ({RANKED_BINS_SQL}), turns AS (
  SELECT 0::BIGINT AS turn, sku,
         row_number() OVER (PARTITION BY sku ORDER BY generated_on NULLS LAST, order_id, line_id)
           AS position,
         order_id, line_id, NULL::VARCHAR AS bin, 0::BIGINT AS marker, need, position AS place
  FROM order_lines JOIN pick_queue USING (order_id)
  WHERE need > 0 AND sku IS NOT NULL
  UNION ALL
  SELECT turn, sku, position, order_id, line_id, next_bin, next_marker, next_need,
         (sum(next_need) OVER (PARTITION BY sku ORDER BY position))::BIGINT
  FROM (
    SELECT t.turn + 1 AS turn, t.sku, position, order_id, line_id,
           if(marker = 0, b.bin, t.bin) AS next_bin,
           if(marker = 0 AND place <= coalesce(balance, 0), place, marker) AS next_marker,
           if(need > 0, need - next_marker, 0) AS next_need
    FROM turns t LEFT JOIN ranked_bins b ON b.sku = t.sku AND b.bin_rank = t.turn + 1
    WHERE t.turn < (SELECT max(bin_rank) FROM ranked_bins)
  )
)
SELECT sku, position, order_id, line_id, bin, marker FROM turns
WHERE turn = (SELECT max(bin_rank) FROM ranked_bins) AND bin NOT IN ('', 'a calcular')
"""

BIN_ASSIGNMENTS_SQL = f"""
SELECT order_id, sku, arg_max(bin, position) AS new_bin FROM ({ALLOCATE_BINS_SQL}) GROUP BY ALL
"""

ALLOCATE_FIRST_FIT_SQL = f"""
WITH RECURSIVE lineup AS ({LINEUP_SQL}), shelves AS (
  SELECT sku, list(bin ORDER BY pieces DESC, bin) AS bins,
         list(pieces ORDER BY pieces DESC, bin) AS balances
  FROM ({BIN_STOCK_SQL}) GROUP BY 1
), steps AS (
  SELECT sku, 0::BIGINT AS position, NULL::INTEGER AS chosen, balances FROM shelves
  UNION ALL
  SELECT sku, position, chosen,
         list_transform(balances, lambda pieces, rank: pieces - if(rank = chosen, need, 0))
  FROM (
    SELECT l.sku, l.position, need, balances,
           list_position(list_transform(balances, lambda pieces: pieces >= need), true) AS chosen
    FROM steps s JOIN lineup l ON l.sku = s.sku AND l.position = s.position + 1
  )
)
SELECT line_id, order_id, sku, need, bins[chosen] AS bin, steps.balances[chosen] AS left_in_bin
FROM lineup LEFT JOIN steps USING (sku, position) LEFT JOIN shelves USING (sku)
"""

DEMAND_POSITIONS_SQL = LINEUP_SQL

ALLOCATE_QUANTITIES_SQL = f"""
WITH lineup AS ({LINEUP_SQL}), shelves AS (
  SELECT *, sum(pieces) OVER (PARTITION BY sku ORDER BY pieces DESC, bin) AS running_stock
  FROM ({BIN_STOCK_SQL})
)
SELECT line_id, order_id, sku, bin,
       (least(running_need, running_stock)
        - greatest(running_need - need, running_stock - pieces))::BIGINT AS qty
FROM lineup JOIN shelves USING (sku) WHERE qty > 0
UNION ALL
SELECT line_id, order_id, sku, NULL, least(need, running_need - coalesce(stock, 0)) AS qty
FROM lineup LEFT JOIN ({SKU_STOCK_SQL}) USING (sku) WHERE qty > 0
"""

ORDER_READINESS_SQL = f"""
SELECT order_id, count(*) AS line_count, count(*) FILTER (got = need) AS full_lines,
       sum(need)::BIGINT AS needed, sum(got)::BIGINT AS covered, covered / needed AS fill_rate
FROM (
  SELECT *, greatest(0, least(need, coalesce(stock, 0) - running_need + need)) AS got
  FROM ({LINEUP_SQL}) LEFT JOIN ({SKU_STOCK_SQL}) USING (sku)
)
GROUP BY 1
"""

SKU_SHORTAGES_SQL = f"""
WITH needs AS (
  SELECT sku, count(DISTINCT order_id) AS order_count, sum(need)::BIGINT AS needed
  FROM ({DEMAND_SQL}) GROUP BY 1
), compared AS (
  SELECT needs.*, coalesce(s.stock, 0) AS stock, coalesce(w.pieces, 0) AS waiting
  FROM needs
  LEFT JOIN ({SKU_STOCK_SQL}) s USING (sku)
  LEFT JOIN (SELECT sku, count(*) AS pieces FROM ({WAITING_PIECES_SQL}) GROUP BY 1) w USING (sku)
)
SELECT *, needed - stock AS shortage, greatest(shortage - waiting, 0) AS shortage_after_shelving
FROM compared WHERE needed > stock
"""

COMPARE_ALLOCATION_RULES_SQL = f"""
WITH visits AS (
  SELECT 'turns' AS rule, sku, new_bin AS bin, need AS qty
  FROM ({DEMAND_SQL}) JOIN ({BIN_ASSIGNMENTS_SQL}) USING (order_id, sku)
  UNION ALL SELECT 'first_fit', sku, bin, need FROM ({ALLOCATE_FIRST_FIT_SQL})
  UNION ALL SELECT 'quantities', sku, bin, qty FROM ({ALLOCATE_QUANTITIES_SQL})
), places AS (
  SELECT rule, count(*) AS line_count, sum(qty) AS wanted, coalesce(max(pieces), 0) AS held
  FROM visits LEFT JOIN ({BIN_STOCK_SQL}) USING (sku, bin)
  WHERE bin IS NOT NULL GROUP BY rule, sku, bin
)
SELECT rule, coalesce(sum(line_count), 0)::BIGINT AS stops,
       coalesce(sum(wanted), 0)::BIGINT AS promised,
       coalesce(sum(least(wanted, held)), 0)::BIGINT AS pickable,
       count(*) FILTER (wanted > held) AS short_bins
FROM (VALUES ('turns'), ('first_fit'), ('quantities')) rules (rule) LEFT JOIN places USING (rule)
GROUP BY 1
"""
