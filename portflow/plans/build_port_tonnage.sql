-- Trade profile per port report: shares, bands and border flag, repeats removed. An edge belongs to the lower band.
WITH bands(nth, band, low, high) AS (
  VALUES (1, '0-20%', 0.0, 0.2), (2, '20-40%', 0.2, 0.4), (3, '40-60%', 0.4, 0.6), (4, '60-80%', 0.6, 0.8), (5, '80-100%', 0.8, 1.0)),
t AS (
  SELECT DISTINCT p.port, p.port_name, p.total, p.latitude1, p.longitude1,
         p."foreign" / nullif(CAST(p.total AS DOUBLE), 0) AS foreign_pct,
         p.domestic / nullif(CAST(p.total AS DOUBLE), 0) AS domestic_pct,
         p.imports / nullif(CAST(p.total AS DOUBLE), 0) AS import_pct,
         p.exports / nullif(CAST(p.total AS DOUBLE), 0) AS export_pct,
         if(p.port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL), 'Border', 'Non-Border') AS port_type
  FROM port_trade p)
SELECT port, port_name, total AS total_tonnage, CAST(latitude1 AS DOUBLE) AS latitude, CAST(longitude1 AS DOUBLE) AS longitude,
  foreign_pct, domestic_pct, import_pct, export_pct,
  (SELECT coalesce(arg_min(band, nth), 'N/A') FROM bands WHERE foreign_pct BETWEEN CAST(low AS DOUBLE) AND CAST(high AS DOUBLE)) AS binned_foreign_pct,
  (SELECT coalesce(arg_min(band, nth), 'N/A') FROM bands WHERE domestic_pct BETWEEN CAST(low AS DOUBLE) AND CAST(high AS DOUBLE)) AS binned_domestic_pct,
  (SELECT coalesce(arg_min(band, nth), 'N/A') FROM bands WHERE import_pct BETWEEN CAST(low AS DOUBLE) AND CAST(high AS DOUBLE)) AS binned_import_pct,
  (SELECT coalesce(arg_min(band, nth), 'N/A') FROM bands WHERE export_pct BETWEEN CAST(low AS DOUBLE) AND CAST(high AS DOUBLE)) AS binned_export_pct,
  port_type
FROM t
