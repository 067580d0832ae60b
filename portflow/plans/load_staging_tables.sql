-- Rows loaded into and rejected from each staging table (text over 4,096 code points is rejected).
SELECT 'crossings' AS table_name,
  count(*) FILTER (WHERE NOT coalesce(length(port_name) > 4096 OR length(state) > 4096 OR length(border) > 4096
    OR length(date) > 4096 OR length(measure) > 4096, false)) AS n_rows,
  count(*) FILTER (WHERE coalesce(length(port_name) > 4096 OR length(state) > 4096 OR length(border) > 4096
    OR length(date) > 4096 OR length(measure) > 4096, false)) AS n_rejected
FROM crossing_counts
UNION ALL
SELECT 'ports', count(*) FILTER (WHERE NOT coalesce(length(port_name) > 4096, false)),
  count(*) FILTER (WHERE coalesce(length(port_name) > 4096, false))
FROM port_trade
