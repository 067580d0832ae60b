-- String columns holding values over 4,096 code points.
WITH s AS (
  SELECT 'crossing_counts' AS table_name, 'port_name' AS column_name, count(*) FILTER (WHERE length(port_name) > 4096) AS n_values, CAST(max(length(port_name)) AS INTEGER) AS max_chars, CAST(max(strlen(port_name)) AS INTEGER) AS max_bytes FROM crossing_counts
  UNION ALL SELECT 'crossing_counts' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE length(state) > 4096) AS n_values, CAST(max(length(state)) AS INTEGER) AS max_chars, CAST(max(strlen(state)) AS INTEGER) AS max_bytes FROM crossing_counts
  UNION ALL SELECT 'crossing_counts' AS table_name, 'border' AS column_name, count(*) FILTER (WHERE length(border) > 4096) AS n_values, CAST(max(length(border)) AS INTEGER) AS max_chars, CAST(max(strlen(border)) AS INTEGER) AS max_bytes FROM crossing_counts
  UNION ALL SELECT 'crossing_counts' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE length(date) > 4096) AS n_values, CAST(max(length(date)) AS INTEGER) AS max_chars, CAST(max(strlen(date)) AS INTEGER) AS max_bytes FROM crossing_counts
  UNION ALL SELECT 'crossing_counts' AS table_name, 'measure' AS column_name, count(*) FILTER (WHERE length(measure) > 4096) AS n_values, CAST(max(length(measure)) AS INTEGER) AS max_chars, CAST(max(strlen(measure)) AS INTEGER) AS max_bytes FROM crossing_counts
  UNION ALL SELECT 'port_trade' AS table_name, 'port_name' AS column_name, count(*) FILTER (WHERE length(port_name) > 4096) AS n_values, CAST(max(length(port_name)) AS INTEGER) AS max_chars, CAST(max(strlen(port_name)) AS INTEGER) AS max_bytes FROM port_trade)
SELECT * FROM s WHERE n_values > 0
