-- Straight-line interpolation of months missing inside each series.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT port_code, measure, month_year, CAST(sum(value) AS BIGINT) AS total_count, year(month_year) * 12 + month(month_year) - 1 AS idx FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL), s AS (SELECT port_code, measure, min(idx) AS lo, max(idx) AS hi FROM t GROUP BY ALL),
a AS (SELECT port_code, measure, unnest(range(lo + 1, hi)) AS idx FROM s),
m AS (SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.port_code = a.port_code AND t.measure IS NOT DISTINCT FROM a.measure AND t.idx = a.idx)),
n AS (SELECT m.port_code, m.measure, m.idx,
  (SELECT max(idx) FROM t WHERE t.port_code = m.port_code AND t.measure IS NOT DISTINCT FROM m.measure AND t.idx < m.idx) AS ia,
  (SELECT min(idx) FROM t WHERE t.port_code = m.port_code AND t.measure IS NOT DISTINCT FROM m.measure AND t.idx > m.idx) AS ib FROM m)
SELECT n.port_code, n.measure, make_date(CAST(n.idx // 12 AS INTEGER), CAST(n.idx % 12 + 1 AS INTEGER), 1) AS month_year,
  CAST(ta.total_count AS DOUBLE) + CAST(tb.total_count - ta.total_count AS DOUBLE) * CAST(n.idx - n.ia AS DOUBLE) / CAST(n.ib - n.ia AS DOUBLE) AS interpolated
FROM n JOIN t ta ON ta.port_code = n.port_code AND ta.measure IS NOT DISTINCT FROM n.measure AND ta.idx = n.ia
JOIN t tb ON tb.port_code = n.port_code AND tb.measure IS NOT DISTINCT FROM n.measure AND tb.idx = n.ib
