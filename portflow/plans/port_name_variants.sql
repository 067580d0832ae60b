-- Folded names reached by several raw spellings under one code.
WITH c AS (SELECT port_code, port_name, lower(regexp_replace(trim(nfc_normalize(port_name)), ' {2,}', ' ', 'g')) AS folded_name
  FROM crossing_counts WHERE port_code IS NOT NULL AND port_name IS NOT NULL)
SELECT port_code, folded_name, count(DISTINCT port_name) AS n_spellings, count(*) AS n_rows
FROM c GROUP BY ALL HAVING count(DISTINCT port_name) > 1
