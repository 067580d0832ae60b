-- 2025 traffic relative to 2019 per port and measure.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT port_code, measure,
  CAST(sum(CASE WHEN year(month_year) = 2019 THEN value END) AS BIGINT) AS total_2019,
  CAST(sum(CASE WHEN year(month_year) = 2025 THEN value END) AS BIGINT) AS total_2025,
  CAST(sum(CASE WHEN year(month_year) = 2025 THEN value END) AS DOUBLE) / nullif(CAST(sum(CASE WHEN year(month_year) = 2019 THEN value END) AS DOUBLE), 0) AS recovery_ratio
FROM c WHERE port_code IS NOT NULL AND month_year IS NOT NULL AND year(month_year) IN (2019, 2025) GROUP BY ALL
