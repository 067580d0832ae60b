-- Rows per year and month partition of the crossings export (NULL month: NULL partition).
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT CAST(year(month_year) AS INTEGER) AS year, CAST(month(month_year) AS INTEGER) AS month, count(*) AS n_rows
FROM c GROUP BY ALL
