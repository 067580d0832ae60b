-- Calendar-month average relative to the series' overall monthly average.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT port_code, measure, month_year, CAST(sum(value) AS BIGINT) AS total_count, year(month_year) * 12 + month(month_year) - 1 AS idx FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL), o AS (SELECT port_code, measure, avg(total_count) AS overall_avg FROM t GROUP BY ALL),
m AS (SELECT port_code, measure, CAST(month(month_year) AS INTEGER) AS month_of_year, avg(total_count) AS month_avg,
  CAST(count(*) AS INTEGER) AS n_years FROM t GROUP BY ALL)
SELECT m.port_code, m.measure, m.month_of_year, m.month_avg, o.overall_avg,
  m.month_avg / nullif(o.overall_avg, 0) AS seasonal_index, m.n_years
FROM m JOIN o ON o.port_code = m.port_code AND o.measure IS NOT DISTINCT FROM m.measure
