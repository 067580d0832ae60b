-- Port rows ranked by import share, rank at most ten, ties kept.
WITH t AS (
  SELECT DISTINCT p.port, p.port_name, p.total, p.latitude1, p.longitude1,
         p."foreign" / nullif(CAST(p.total AS DOUBLE), 0) AS foreign_pct,
         p.domestic / nullif(CAST(p.total AS DOUBLE), 0) AS domestic_pct,
         p.imports / nullif(CAST(p.total AS DOUBLE), 0) AS import_pct,
         p.exports / nullif(CAST(p.total AS DOUBLE), 0) AS export_pct,
         if(p.port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL), 'Border', 'Non-Border') AS port_type
  FROM port_trade p),
r AS (SELECT port, port_name, import_pct, CAST(rank() OVER (ORDER BY import_pct DESC) AS INTEGER) AS exposure_rank
  FROM t WHERE import_pct IS NOT NULL)
SELECT * FROM r WHERE exposure_rank <= 10
