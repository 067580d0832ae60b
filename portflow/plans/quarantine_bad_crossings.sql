-- Rows that cannot feed monthly reporting, with their first failing check.
WITH r AS (SELECT *, CASE WHEN port_code IS NULL THEN 'null_port_code'
  WHEN NOT coalesce((regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0), false) THEN 'bad_date'
  WHEN value IS NULL THEN 'null_value' WHEN value < 0 THEN 'negative_value' END AS reason FROM crossing_counts)
SELECT * FROM r WHERE reason IS NOT NULL
