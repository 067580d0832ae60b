-- Truck traffic 2025 against 2024 for import-dependent ports with crossings.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM port_trade) QUALIFY row_number() OVER (PARTITION BY port ORDER BY year DESC) = 1), c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts WHERE port_code IS NOT NULL),
k AS (SELECT port_code,
  CAST(sum(CASE WHEN lower(trim(measure)) = 'trucks' AND year(month_year) = 2024 THEN value END) AS BIGINT) AS trucks_2024,
  CAST(sum(CASE WHEN lower(trim(measure)) = 'trucks' AND year(month_year) = 2025 THEN value END) AS BIGINT) AS trucks_2025
  FROM c GROUP BY port_code),
e AS (SELECT l.*, CAST(imports AS DOUBLE) / CAST(total AS DOUBLE) AS import_share FROM l WHERE total > 0 AND imports IS NOT NULL)
SELECT e.port, e.port_name, e.import_share, k.trucks_2024, k.trucks_2025,
  CAST(k.trucks_2025 - k.trucks_2024 AS DOUBLE) / nullif(CAST(k.trucks_2024 AS DOUBLE), 0) AS change_pct
FROM e JOIN k ON k.port_code = e.port WHERE e.import_share >= 0.5
