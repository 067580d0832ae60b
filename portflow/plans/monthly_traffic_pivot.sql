-- One count column per measure, per port and month.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0 THEN make_date(CAST(substr(trim(date), 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))), 1) END AS month_year FROM crossing_counts), k AS (SELECT port_code, month_year, lower(trim(measure)) AS m, value FROM c WHERE port_code IS NOT NULL AND month_year IS NOT NULL)
SELECT port_code, month_year, CAST(sum(CASE WHEN m = 'personal vehicles' THEN value END) AS BIGINT) AS personal_vehicles, CAST(sum(CASE WHEN m = 'personal vehicle passengers' THEN value END) AS BIGINT) AS personal_vehicle_passengers, CAST(sum(CASE WHEN m = 'pedestrians' THEN value END) AS BIGINT) AS pedestrians, CAST(sum(CASE WHEN m = 'buses' THEN value END) AS BIGINT) AS buses, CAST(sum(CASE WHEN m = 'bus passengers' THEN value END) AS BIGINT) AS bus_passengers, CAST(sum(CASE WHEN m = 'trucks' THEN value END) AS BIGINT) AS trucks, CAST(sum(CASE WHEN m = 'truck containers loaded' THEN value END) AS BIGINT) AS truck_containers_loaded, CAST(sum(CASE WHEN m = 'truck containers empty' THEN value END) AS BIGINT) AS truck_containers_empty, CAST(sum(CASE WHEN m = 'trains' THEN value END) AS BIGINT) AS trains, CAST(sum(CASE WHEN m = 'train passengers' THEN value END) AS BIGINT) AS train_passengers, CAST(sum(CASE WHEN m = 'rail containers loaded' THEN value END) AS BIGINT) AS rail_containers_loaded, CAST(sum(CASE WHEN m = 'rail containers empty' THEN value END) AS BIGINT) AS rail_containers_empty
FROM k WHERE m IN ('personal vehicles','personal vehicle passengers','pedestrians','buses','bus passengers','trucks','truck containers loaded','truck containers empty','trains','train passengers','rail containers loaded','rail containers empty')
GROUP BY port_code, month_year
