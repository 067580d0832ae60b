-- Keys added or changed after 2026-01-01 UTC.
WITH o AS (SELECT port_code, port_name, date, measure, value, 1 AS present FROM crossing_counts
  WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST) = 1),
n AS (SELECT port_code, port_name, date, measure, value FROM crossing_counts
  QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST) = 1)
SELECT n.port_code, n.port_name, n.date, n.measure,
  CASE WHEN o.present IS NULL THEN 'inserted' ELSE 'updated' END AS change,
  o.value AS old_value, n.value AS new_value
FROM n LEFT JOIN o ON o.port_code IS NOT DISTINCT FROM n.port_code AND o.port_name IS NOT DISTINCT FROM n.port_name
  AND o.date IS NOT DISTINCT FROM n.date AND o.measure IS NOT DISTINCT FROM n.measure
WHERE o.present IS NULL OR o.value IS DISTINCT FROM n.value
