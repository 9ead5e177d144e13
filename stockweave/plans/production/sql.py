"""DuckDB reference queries that define the expected output of the production reports."""

LATEST_PRODUCTION_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY production_order DESC, pieces NULLS LAST) AS position,
       production_order, pieces
FROM erp_production_moves WHERE company = 1 AND phase = 236
QUALIFY position <= 200000
"""

PHASE_LEAD_TIMES_SQL = """
WITH reached AS (
  SELECT production_order, phase, epoch_us(min(moved_at)) AS micros
  FROM erp_production_moves WHERE company = 1 AND moved_at IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT phase AS from_phase, lead(phase) OVER in_order AS to_phase,
         (lead(micros) OVER in_order - micros) / 3600e6 AS duration
  FROM reached WINDOW in_order AS (PARTITION BY production_order ORDER BY micros, phase)
)
SELECT from_phase, to_phase, count(*) AS transitions, avg(duration) AS mean_hours,
       quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM steps WHERE to_phase IS NOT NULL GROUP BY ALL
"""

PRODUCTION_IN_PROGRESS_SQL = """
SELECT production_order,
       max(try_cast(pieces AS BIGINT)) FILTER (regexp_full_match(pieces, ' *[0-9]{1,9} *'))
         AS pieces,
       first(phase ORDER BY moved_at DESC NULLS LAST, phase DESC) AS last_phase,
       (epoch_us(TIMESTAMP '2024-01-31 08:05:59') - epoch_us(max(moved_at))) / 86400e6 AS idle_days
FROM erp_production_moves
ANTI JOIN (FROM erp_production_moves WHERE phase = 236) USING (company, production_order)
WHERE company = 1
GROUP BY 1
"""
