-- Natural keys delivered more than once.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT port_code, port_name, month_year, measure, count(*) AS n_rows, count(DISTINCT value) AS n_values,
  min(value) AS min_value, max(value) AS max_value, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM c GROUP BY port_code, port_name, month_year, measure HAVING count(*) > 1
