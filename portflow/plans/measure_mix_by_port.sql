-- Share of each measure in a port's all-time traffic.
WITH m AS (SELECT port_code, measure, CAST(sum(value) AS BIGINT) AS total_count FROM crossing_counts WHERE port_code IS NOT NULL GROUP BY ALL),
p AS (SELECT port_code, CAST(sum(value) AS BIGINT) AS port_total FROM crossing_counts WHERE port_code IS NOT NULL GROUP BY ALL)
SELECT m.port_code, m.measure, m.total_count, p.port_total,
       CAST(m.total_count AS DOUBLE) / nullif(CAST(p.port_total AS DOUBLE), 0) AS share
FROM m JOIN p USING (port_code)
