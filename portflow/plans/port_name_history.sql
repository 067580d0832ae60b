-- Validity periods of each code's dominant monthly name.
WITH c AS (SELECT port_code, port_name, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts),
n AS (SELECT port_code, month_year, port_name, count(*) AS k FROM c
  WHERE port_code IS NOT NULL AND port_name IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL),
d AS (SELECT port_code, month_year, port_name FROM n QUALIFY row_number() OVER (PARTITION BY port_code, month_year ORDER BY k DESC, port_name) = 1),
g AS (SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY month_year) - row_number() OVER (PARTITION BY port_code, port_name ORDER BY month_year) AS grp FROM d)
SELECT port_code, port_name, min(month_year) AS valid_from, max(month_year) AS valid_to, CAST(count(*) AS INTEGER) AS n_months
FROM g GROUP BY port_code, port_name, grp
