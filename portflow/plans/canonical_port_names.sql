-- Most common normalised spelling per code.
WITH c AS (SELECT port_code, trim(nfc_normalize(port_name)) AS name FROM crossing_counts WHERE port_code IS NOT NULL),
n AS (SELECT port_code, name, count(*) AS k FROM c WHERE name IS NOT NULL GROUP BY ALL),
b AS (SELECT port_code, name FROM n QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY k DESC, name) = 1)
SELECT c.port_code, (SELECT b.name FROM b WHERE b.port_code = c.port_code) AS canonical_name,
  count(DISTINCT lower(c.name)) AS n_names, count(*) AS n_rows
FROM c GROUP BY c.port_code
