-- Rows breaking each data-quality rule.
WITH n AS (SELECT count(*) AS total FROM crossing_counts),
k AS (
  SELECT 'null_port_code' AS check, count(*) FILTER (WHERE port_code IS NULL) AS n_rows FROM crossing_counts
  UNION ALL SELECT 'null_port_name', count(*) FILTER (WHERE port_name IS NULL) FROM crossing_counts
  UNION ALL SELECT 'null_state', count(*) FILTER (WHERE state IS NULL) FROM crossing_counts
  UNION ALL SELECT 'null_value', count(*) FILTER (WHERE value IS NULL) FROM crossing_counts
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE NOT coalesce((regexp_full_match(trim(date), '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(trim(date), 1, 3))) > 0), false)) FROM crossing_counts
  UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE value < 0) FROM crossing_counts
  UNION ALL SELECT 'zero_value', count(*) FILTER (WHERE value = 0) FROM crossing_counts
  UNION ALL SELECT 'untrimmed_text', count(*) FILTER (WHERE coalesce(port_name LIKE ' %' OR port_name LIKE '% ', false)
     OR coalesce(measure LIKE ' %' OR measure LIKE '% ', false) OR coalesce(date LIKE ' %' OR date LIKE '% ', false)) FROM crossing_counts
  UNION ALL SELECT 'non_nfc_name', count(*) FILTER (WHERE port_name <> nfc_normalize(port_name)) FROM crossing_counts
  UNION ALL SELECT 'long_name', count(*) FILTER (WHERE length(port_name) > 4096) FROM crossing_counts
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM crossing_counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crossing_counts)))
SELECT k.check, CAST(k.n_rows AS BIGINT) AS n_rows, CAST(k.n_rows AS DOUBLE) / nullif(n.total, 0) AS share FROM k, n
