-- Monthly movement of people, vehicles and containers.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts)
SELECT month_year,
  CASE WHEN lower(trim(measure)) IN ('personal vehicle passengers','bus passengers','train passengers','pedestrians') THEN 'people'
       WHEN lower(trim(measure)) IN ('personal vehicles','buses','trucks','trains') THEN 'vehicles'
       WHEN lower(trim(measure)) IN ('truck containers loaded','truck containers empty','rail containers loaded','rail containers empty') THEN 'containers'
       ELSE 'other' END AS category,
  CAST(sum(value) AS BIGINT) AS total_count
FROM c WHERE month_year IS NOT NULL GROUP BY ALL
