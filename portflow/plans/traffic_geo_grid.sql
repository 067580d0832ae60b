-- Yearly traffic per one-degree cell.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       CAST(year(month_year) AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total_count,
       count(DISTINCT port_code) AS n_ports
FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL
