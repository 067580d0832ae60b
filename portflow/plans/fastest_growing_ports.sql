-- Ten ports with the largest growth from 2024 to 2025.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), y AS (SELECT port_code,
  CAST(coalesce(sum(CASE WHEN year(month_year) = 2024 THEN value END), 0) AS BIGINT) AS total_2024,
  CAST(coalesce(sum(CASE WHEN year(month_year) = 2025 THEN value END), 0) AS BIGINT) AS total_2025
  FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY port_code)
SELECT port_code, total_2024, total_2025, CAST(total_2025 - total_2024 AS DOUBLE) / total_2024 AS growth
FROM y WHERE total_2024 >= 10000 ORDER BY growth DESC, port_code LIMIT 10
