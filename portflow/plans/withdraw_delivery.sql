-- Monthly totals over the current state with and without the rows received in December 2025.
WITH m AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year, received_at AT TIME ZONE 'UTC' >= TIMESTAMP '2025-12-01' AND received_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-01-01' AS faulty FROM crossing_counts),
a AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST) = 1),
b AS (SELECT * FROM m WHERE NOT faulty QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST) = 1),
o AS (SELECT port_name, port_code, month_year, measure, CAST(sum(value) AS BIGINT) AS old_count FROM a GROUP BY ALL),
n AS (SELECT port_name, port_code, month_year, measure, CAST(sum(value) AS BIGINT) AS new_count, true AS stays FROM b GROUP BY ALL)
SELECT o.port_name, o.port_code, o.month_year, o.measure AS cargo_type, CASE WHEN stays THEN 'updated' ELSE 'removed' END AS change, old_count, new_count
FROM o LEFT JOIN n ON o.port_name IS NOT DISTINCT FROM n.port_name AND o.port_code IS NOT DISTINCT FROM n.port_code AND o.month_year IS NOT DISTINCT FROM n.month_year AND o.measure IS NOT DISTINCT FROM n.measure
WHERE stays IS NULL OR old_count IS DISTINCT FROM new_count
