-- Each month's total per measure against the same calendar month twelve months earlier.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), d AS (SELECT month_year, measure AS cargo_type, CAST(sum(value) AS BIGINT) AS total_count FROM c GROUP BY ALL)
SELECT d.month_year, d.cargo_type, d.total_count, p.total_count AS prior_count,
       CAST(d.total_count - p.total_count AS BIGINT) AS abs_change,
       CAST(d.total_count - p.total_count AS DOUBLE) / nullif(CAST(p.total_count AS DOUBLE), 0) AS pct_change
FROM d LEFT JOIN d p ON p.cargo_type = d.cargo_type AND CAST(p.month_year + INTERVAL 12 MONTH AS DATE) = d.month_year
