-- Dense rank of ports by total within each year.
WITH d AS (SELECT DISTINCT port, port_name, year, total FROM port_trade WHERE total IS NOT NULL)
SELECT year, port, port_name, total, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS tonnage_rank FROM d
