-- Year-over-year change in total tonnage.
WITH d AS (SELECT DISTINCT * FROM port_trade)
SELECT d.port, d.year, d.total, p.total AS prior_total, CAST(d.total - p.total AS BIGINT) AS change,
  CAST(d.total - p.total AS DOUBLE) / nullif(CAST(p.total AS DOUBLE), 0) AS pct_change
FROM d JOIN d p ON p.port = d.port AND p.year = d.year - 1
