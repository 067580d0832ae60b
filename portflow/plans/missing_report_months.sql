-- Months skipped between a series' first and last report.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), r AS (SELECT DISTINCT port_code, measure, year(month_year) * 12 + month(month_year) - 1 AS idx FROM c
  WHERE port_code IS NOT NULL AND month_year IS NOT NULL),
s AS (SELECT port_code, measure, min(idx) AS lo, max(idx) AS hi FROM r GROUP BY ALL),
a AS (SELECT port_code, measure, unnest(range(lo + 1, hi)) AS idx FROM s)
SELECT a.port_code, a.measure, make_date(CAST(a.idx // 12 AS INTEGER), CAST(a.idx % 12 + 1 AS INTEGER), 1) AS missing_month
FROM a WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.port_code = a.port_code AND r.measure IS NOT DISTINCT FROM a.measure AND r.idx = a.idx)
