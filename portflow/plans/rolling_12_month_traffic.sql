-- Trailing twelve-calendar-month totals.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT port_code, measure, month_year, CAST(sum(value) AS BIGINT) AS total_count, year(month_year) * 12 + month(month_year) - 1 AS idx FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL)
SELECT t.port_code, t.measure, t.month_year, t.total_count, CAST(sum(p.total_count) AS BIGINT) AS rolling_total,
       CAST(count(*) AS INTEGER) AS n_months
FROM t JOIN t p ON p.port_code = t.port_code AND p.measure IS NOT DISTINCT FROM t.measure AND p.idx BETWEEN t.idx - 11 AND t.idx
GROUP BY t.port_code, t.measure, t.month_year, t.total_count
