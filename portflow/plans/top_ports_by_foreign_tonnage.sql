-- The ten port rows with the most foreign tonnage.
WITH t AS (
  SELECT DISTINCT p.port, p.port_name, p.total, p.latitude1, p.longitude1,
         p."foreign" / nullif(CAST(p.total AS DOUBLE), 0) AS foreign_pct,
         p.domestic / nullif(CAST(p.total AS DOUBLE), 0) AS domestic_pct,
         p.imports / nullif(CAST(p.total AS DOUBLE), 0) AS import_pct,
         p.exports / nullif(CAST(p.total AS DOUBLE), 0) AS export_pct,
         if(p.port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL), 'Border', 'Non-Border') AS port_type
  FROM port_trade p),
f AS (SELECT port, port_name, port_type, CAST(round(CAST(total AS DOUBLE) * foreign_pct) AS BIGINT) AS foreign_tonnage FROM t)
SELECT * FROM f WHERE foreign_tonnage IS NOT NULL ORDER BY foreign_tonnage DESC, port, port_name LIMIT 10
