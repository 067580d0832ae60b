-- Months far from the series median by median absolute deviation.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT port_code, measure, month_year, CAST(sum(value) AS BIGINT) AS total_count, year(month_year) * 12 + month(month_year) - 1 AS idx FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL), m AS (SELECT port_code, measure, median(total_count) AS median_count FROM t GROUP BY ALL),
d AS (SELECT t.*, m.median_count FROM t JOIN m ON m.port_code = t.port_code AND m.measure IS NOT DISTINCT FROM t.measure),
a AS (SELECT port_code, measure, median(abs(total_count - median_count)) AS mad FROM d GROUP BY ALL),
s AS (SELECT d.port_code, d.measure, d.month_year, d.total_count, CAST(d.median_count AS DOUBLE) AS median_count, CAST(a.mad AS DOUBLE) AS mad,
  (d.total_count - d.median_count) / (1.4826 * a.mad) AS score
  FROM d JOIN a ON a.port_code = d.port_code AND a.measure IS NOT DISTINCT FROM d.measure)
SELECT * FROM s WHERE mad > 0 AND abs(score) > 3.5
