-- How natural keys were revised across deliveries.
SELECT port_code, port_name, date, measure, count(*) AS n_deliveries,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  (array_agg(value ORDER BY received_at ASC, value DESC NULLS LAST))[1] AS first_value,
  (array_agg(value ORDER BY received_at DESC, value DESC NULLS LAST))[1] AS last_value,
  count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) > 1 AS changed
FROM crossing_counts GROUP BY port_code, port_name, date, measure
HAVING count(DISTINCT received_at) >= 2
