-- Port, state and grand totals.
SELECT CASE grouping(state, port_code) WHEN 0 THEN 'port' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, port_code, CAST(sum(value) AS BIGINT) AS total_count, count(*) AS n_rows
FROM crossing_counts GROUP BY ROLLUP (state, port_code)
