-- Export-import balance from each port's latest report.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM port_trade) QUALIFY row_number() OVER (PARTITION BY port ORDER BY year DESC) = 1)
SELECT port, port_name, year, imports, exports, CAST(exports - imports AS BIGINT) AS balance,
  CAST(exports AS DOUBLE) / nullif(CAST(imports AS DOUBLE), 0) AS export_import_ratio,
  CASE WHEN port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL) THEN 'Border' ELSE 'Non-Border' END AS port_type
FROM l
