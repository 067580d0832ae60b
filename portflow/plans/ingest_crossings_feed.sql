-- Typed crossings records of well-formed lines whose typed fields all parse.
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
w AS (SELECT file_name, line_no,
    max(CASE WHEN column_name = 'Port Name' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS port_name, max(CASE WHEN column_name = 'State' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS state, max(CASE WHEN column_name = 'Port Code' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS port_code, max(CASE WHEN column_name = 'Border' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS border,
    max(CASE WHEN column_name = 'Date' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS date, max(CASE WHEN column_name = 'Measure' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS measure, max(CASE WHEN column_name = 'Value' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS value, max(CASE WHEN column_name = 'Latitude' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS latitude, max(CASE WHEN column_name = 'Longitude' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS longitude
  FROM v WHERE starts_with(file_name, 'crossings.') GROUP BY file_name, line_no),
t AS (SELECT file_name, line_no, port_name, state, TRY_CAST(port_code AS BIGINT) AS port_code, border, date, measure,
    TRY_CAST(value AS BIGINT) AS value, TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
    (port_code IS NULL OR (regexp_full_match(port_code, '[+-]?[0-9]+') AND TRY_CAST(port_code AS BIGINT) IS NOT NULL))
    AND (value IS NULL OR (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL))
    AND (latitude IS NULL OR regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (longitude IS NULL OR regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS ok
  FROM w)
SELECT file_name, line_no, port_name, state, port_code, border, date, measure, value, latitude, longitude FROM t WHERE ok
