-- Totals for every combination of border, measure and year.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT CAST(grouping(border, measure, year(month_year)) AS INTEGER) AS grouping_id, border, measure,
       CAST(year(month_year) AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total_count, count(*) AS n_rows
FROM c GROUP BY CUBE (border, measure, year(month_year))
