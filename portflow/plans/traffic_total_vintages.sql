-- For each lateness, the latest value of every key among the rows that had arrived by then, summed.
WITH m AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts),
r AS (SELECT *, CAST((year(received_at AT TIME ZONE 'UTC') - year(month_year)) * 12 + month(received_at AT TIME ZONE 'UTC') - month(month_year) AS INTEGER) AS lateness FROM m WHERE month_year IS NOT NULL),
g AS (SELECT DISTINCT month_year, measure AS cargo_type, lateness AS seen FROM r),
k AS (SELECT g.*, r.value FROM g JOIN r ON r.month_year = g.month_year AND r.measure IS NOT DISTINCT FROM g.cargo_type AND r.lateness <= g.seen QUALIFY row_number() OVER (PARTITION BY g.month_year, g.cargo_type, g.seen, port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST) = 1),
t AS (SELECT month_year, cargo_type, seen AS lateness, CAST(sum(value) AS BIGINT) AS total_count FROM k GROUP BY ALL)
SELECT *, total_count / CAST(nullif(last_value(total_count) OVER (PARTITION BY month_year, cargo_type ORDER BY lateness ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS DOUBLE) AS share_of_latest FROM t
