-- Port tonnage rows per share band and metric, with border counts. An edge belongs to the lower band.
WITH bands(nth, band, low, high) AS (
  VALUES (1, '0-20%', 0.0, 0.2), (2, '20-40%', 0.2, 0.4), (3, '40-60%', 0.4, 0.6), (4, '60-80%', 0.6, 0.8), (5, '80-100%', 0.8, 1.0)),
t AS (
  SELECT DISTINCT p.port, p.port_name, p.total, p.latitude1, p.longitude1,
         p."foreign" / nullif(CAST(p.total AS DOUBLE), 0) AS foreign_pct,
         p.domestic / nullif(CAST(p.total AS DOUBLE), 0) AS domestic_pct,
         p.imports / nullif(CAST(p.total AS DOUBLE), 0) AS import_pct,
         p.exports / nullif(CAST(p.total AS DOUBLE), 0) AS export_pct,
         if(p.port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL), 'Border', 'Non-Border') AS port_type
  FROM port_trade p),
u AS (
  SELECT 'foreign' AS metric, foreign_pct AS share, port_type FROM t
  UNION ALL SELECT 'domestic', domestic_pct, port_type FROM t
  UNION ALL SELECT 'import', import_pct, port_type FROM t
  UNION ALL SELECT 'export', export_pct, port_type FROM t),
b AS (SELECT metric, port_type, (SELECT coalesce(arg_min(band, nth), 'N/A') FROM bands WHERE share BETWEEN CAST(low AS DOUBLE) AND CAST(high AS DOUBLE)) AS band FROM u)
SELECT metric, band, count(*) AS n_rows, count(*) FILTER (WHERE port_type = 'Border') AS n_border FROM b GROUP BY ALL
