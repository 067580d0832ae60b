-- Typed port reports of well-formed lines whose typed fields all parse.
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
w AS (SELECT file_name, line_no, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'port' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS port, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'port_name' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS port_name, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'year' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS year, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'total' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS total, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'foreign' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS "foreign",
    max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'domestic' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS domestic, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'imports' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS imports, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'exports' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS exports, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'latitude1' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS latitude1, max(CASE WHEN lower(replace(column_name, ' ', '_')) = 'longitude1' AND value NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END) AS longitude1
  FROM v WHERE starts_with(file_name, 'ports.') GROUP BY file_name, line_no),
t AS (SELECT file_name, line_no, port_name,
    TRY_CAST(regexp_extract("port", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "port", TRY_CAST(regexp_extract("year", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "year", TRY_CAST(regexp_extract("total", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "total", TRY_CAST(regexp_extract("foreign", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "foreign", TRY_CAST(regexp_extract("domestic", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "domestic", TRY_CAST(regexp_extract("imports", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "imports", TRY_CAST(regexp_extract("exports", '^([+-]?[0-9]+)', 1) AS BIGINT) AS "exports",
    TRY_CAST(latitude1 AS DOUBLE) AS latitude1, TRY_CAST(longitude1 AS DOUBLE) AS longitude1,
    ("port" IS NULL OR (regexp_full_match("port", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("port", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("year" IS NULL OR (regexp_full_match("year", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("year", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("total" IS NULL OR (regexp_full_match("total", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("total", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("foreign" IS NULL OR (regexp_full_match("foreign", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("foreign", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("domestic" IS NULL OR (regexp_full_match("domestic", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("domestic", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("imports" IS NULL OR (regexp_full_match("imports", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("imports", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND ("exports" IS NULL OR (regexp_full_match("exports", '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract("exports", '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AND (latitude1 IS NULL OR regexp_full_match(latitude1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (longitude1 IS NULL OR regexp_full_match(longitude1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS ok
  FROM w)
SELECT file_name, line_no, port, port_name, year, total, "foreign", domestic, imports, exports, latitude1, longitude1 FROM t WHERE ok
