-- Falls in imports by a fifth or more: each peak with the first later report that reaches it again, and the lowest between them.
WITH r AS (SELECT port, year, any_value(imports) AS imports, any_value(total) AS total FROM port_trade_history WHERE imports IS NOT NULL GROUP BY ALL),
p AS (
  SELECT *, (SELECT min(b.year) FROM r b WHERE b.port = a.port AND b.year > a.year AND b.imports >= a.imports) AS recovery_year
  FROM r a
  WHERE imports > 0
    AND NOT EXISTS (SELECT 1 FROM r b WHERE b.port = a.port AND b.year < a.year AND b.imports > a.imports)
    AND (SELECT arg_min(b.imports, b.year) FROM r b WHERE b.port = a.port AND b.year > a.year) < imports),
l AS (
  SELECT p.port, p.year AS peak_year, p.recovery_year, p.imports AS peak_imports, p.total AS peak_total,
         min(row(r.imports, r.year, r.total)) AS low
  FROM p JOIN r ON r.port = p.port AND r.year > p.year AND (p.recovery_year IS NULL OR r.year < p.recovery_year)
  GROUP BY ALL)
SELECT port, peak_year, low[2] AS low_year, recovery_year, peak_imports, low[1] AS low_imports,
       CAST(peak_imports - low[1] AS DOUBLE) / peak_imports AS loss_share, low[3] - peak_total AS total_change
FROM l WHERE low[1] * 5 <= peak_imports * 4
