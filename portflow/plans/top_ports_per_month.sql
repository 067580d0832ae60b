-- Five busiest ports per month and measure, ties kept.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), t AS (SELECT month_year, measure, port_code, CAST(sum(value) AS BIGINT) AS total_count FROM c WHERE port_code IS NOT NULL AND value IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_year, measure ORDER BY total_count DESC) AS INTEGER) AS port_rank FROM t)
SELECT * FROM r WHERE port_rank <= 5
