-- Monthly traffic over the current state rather than over every delivery.
WITH s AS (SELECT * FROM crossing_counts QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST, state DESC NULLS LAST, border DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1)
SELECT port_name, port_code, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year, measure AS cargo_type, CAST(sum(value) AS BIGINT) AS monthly_count
FROM s GROUP BY ALL
