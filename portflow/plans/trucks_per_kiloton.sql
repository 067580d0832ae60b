-- Truck crossings per thousand tons in the report year.
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM port_trade) QUALIFY row_number() OVER (PARTITION BY port ORDER BY year DESC) = 1), c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts WHERE port_code IS NOT NULL),
k AS (SELECT port_code, year(month_year) AS y, CAST(sum(value) AS BIGINT) AS trucks FROM c
  WHERE lower(trim(measure)) = 'trucks' AND month_year IS NOT NULL GROUP BY ALL)
SELECT l.port, l.year, l.total, k.trucks, CAST(k.trucks AS DOUBLE) / nullif(CAST(l.total AS DOUBLE) / 1000.0, 0) AS trucks_per_kiloton
FROM l LEFT JOIN k ON k.port_code = l.port AND k.y = l.year
WHERE l.port IN (SELECT port_code FROM crossing_counts WHERE port_code IS NOT NULL)
