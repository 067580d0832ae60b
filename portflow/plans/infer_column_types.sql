-- Column types inferred from all delivered values (missing-value tokens count as NULL).
WITH l AS (
  SELECT file_name, line_no,
    regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END, chr(13) || '$', '') AS text
  FROM feed_lines),
p AS (SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS par FROM l),
o AS (SELECT *, coalesce(sum(par) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS open_before FROM p),
s AS (SELECT *, max(CASE WHEN NOT open_before THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec FROM o),
r AS (SELECT file_name, rec AS line_no, string_agg(text, chr(10) ORDER BY line_no) AS text FROM s GROUP BY file_name, rec),
h AS (SELECT file_name, text AS header_text FROM r WHERE line_no = 1),
u AS (SELECT r.*, h.header_text, regexp_replace(r.text, '"([^"]|"")*"', '', 'g') AS bare FROM r JOIN h USING (file_name)),
k AS (SELECT file_name, line_no, text,
    CAST(length(bare) - length(replace(bare, ',', '')) + 1 AS INTEGER) AS n_fields,
    CAST(length(header_text) - length(replace(header_text, ',', '')) + 1 AS INTEGER) AS n_expected,
    CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank' WHEN text = header_text THEN 'header_repeat'
         WHEN length(bare) - length(replace(bare, ',', '')) = length(header_text) - length(replace(header_text, ',', '')) THEN 'good'
         ELSE 'ragged' END AS kind
  FROM u),
g AS (SELECT k.file_name, k.line_no, h.header_text,
    regexp_extract_all(k.text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
  FROM k JOIN h USING (file_name) WHERE k.kind = 'good'),
f AS (SELECT file_name, line_no, string_split(header_text, ',') AS header,
    list_transform(raw_fields, lambda x: CASE WHEN regexp_full_match(x, '(?s)".*"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
  FROM g),
v AS (SELECT file_name, line_no, unnest(header) AS column_name, unnest(fields) AS value FROM f),
n AS (SELECT split_part(file_name, '.', 1) AS dataset, column_name,
    CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
                        '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE value END AS v FROM v),
a AS (SELECT dataset, column_name, count(v) AS n_values, count(*) - count(v) AS n_nulls,
    bool_and(CASE WHEN v IS NOT NULL THEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL END) AS is_int,
    bool_and(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_dec,
    bool_and(regexp_full_match(lower(v), 'true|false')) AS is_bool
  FROM n GROUP BY ALL)
SELECT dataset, column_name,
  CASE WHEN n_values = 0 THEN 'double' WHEN is_int THEN 'bigint' WHEN is_dec THEN 'double' WHEN is_bool THEN 'boolean' ELSE 'string' END AS inferred_type,
  n_values, n_nulls
FROM a
