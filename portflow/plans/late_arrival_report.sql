-- Calendar months from the reported month to delivery, per month.
WITH c AS (SELECT CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year, timezone('UTC', received_at) AS r FROM crossing_counts),
l AS (SELECT month_year, CAST((year(r) - year(month_year)) * 12 + month(r) - month(month_year) AS INTEGER) AS lateness FROM c WHERE month_year IS NOT NULL)
SELECT month_year, count(*) AS n_rows, count(*) FILTER (WHERE lateness > 6) AS n_late, max(lateness) AS max_lateness,
  CAST(count(*) FILTER (WHERE lateness > 6) AS DOUBLE) / count(*) AS share_late
FROM l GROUP BY month_year
