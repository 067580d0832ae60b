-- Activity profile per port code.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT port_code, min(month_year) AS first_month, max(month_year) AS last_month,
       count(DISTINCT month_year) AS n_months, count(DISTINCT measure) AS n_measures,
       count(DISTINCT port_name) AS n_names, count(*) AS n_rows
FROM c WHERE port_code IS NOT NULL GROUP BY port_code
