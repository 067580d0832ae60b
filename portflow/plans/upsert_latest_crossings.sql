-- Current state: per natural key the latest delivered row.
SELECT port_name, state, port_code, border, date, measure, value, latitude, longitude, received_at
FROM crossing_counts QUALIFY row_number() OVER (PARTITION BY port_code, port_name, date, measure ORDER BY received_at DESC, value DESC NULLS LAST, state DESC NULLS LAST, border DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
