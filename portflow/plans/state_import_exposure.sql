-- Import dependence per state.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM port_trade) QUALIFY row_number() OVER (PARTITION BY port ORDER BY year DESC) = 1), s AS (SELECT DISTINCT port_code, state FROM crossing_counts WHERE port_code IS NOT NULL AND state IS NOT NULL)
SELECT s.state, count(*) AS n_ports, CAST(sum(l.total) AS BIGINT) AS total_tonnage, CAST(sum(l.imports) AS BIGINT) AS import_tonnage,
  CAST(sum(l.imports) AS DOUBLE) / nullif(CAST(sum(l.total) AS DOUBLE), 0) AS import_share
FROM l JOIN s ON s.port_code = l.port GROUP BY s.state
