-- Each port's share of its border's monthly traffic per measure.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT border, month_year, measure, port_code, CAST(sum(value) AS BIGINT) AS port_count FROM c
  WHERE port_code IS NOT NULL AND border IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL),
b AS (SELECT *, CAST(sum(port_count) OVER (PARTITION BY border, month_year, measure) AS BIGINT) AS border_total FROM t)
SELECT border, month_year, measure, port_code, port_count, border_total,
       CAST(port_count AS DOUBLE) / nullif(CAST(border_total AS DOUBLE), 0) AS share FROM b
