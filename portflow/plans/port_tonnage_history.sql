-- Per port the longest runs of successive yearly reports with the same five figures.
WITH r AS (SELECT DISTINCT port, year, total, "foreign", domestic, imports, exports FROM port_trade_history),
f AS (SELECT *, row_number() OVER (PARTITION BY port ORDER BY year) - row_number() OVER (PARTITION BY port, total, "foreign", domestic, imports, exports ORDER BY year) AS run FROM r)
SELECT port, CAST(min(year) AS INTEGER) AS valid_from, CAST(max(year) AS INTEGER) AS valid_to, CAST(count(*) AS INTEGER) AS n_reports,
       total, "foreign", domestic, imports, exports, max(year) = max(max(year)) OVER (PARTITION BY port) AS is_current
FROM f GROUP BY port, run, total, "foreign", domestic, imports, exports
