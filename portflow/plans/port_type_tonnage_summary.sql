-- Border and non-border ports by count and tonnage, from latest reports.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM port_trade) QUALIFY row_number() OVER (PARTITION BY port ORDER BY year DESC) = 1), f AS (SELECT l.*, CASE WHEN port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL) THEN 'Border' ELSE 'Non-Border' END AS port_type FROM l)
SELECT port_type, count(*) AS n_ports, CAST(sum(total) AS BIGINT) AS total_tonnage, CAST(sum("foreign") AS BIGINT) AS foreign_tonnage,
  CAST(sum(imports) AS BIGINT) AS import_tonnage, CAST(sum(imports) AS DOUBLE) / nullif(CAST(sum(total) AS DOUBLE), 0) AS import_share
FROM f GROUP BY port_type
