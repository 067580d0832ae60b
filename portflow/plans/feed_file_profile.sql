-- Per delivered file: physical lines, blank lines, repeated headers, good and ragged records.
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
n AS (SELECT file_name, count(*) AS n_lines FROM feed_lines GROUP BY file_name)
SELECT n.file_name, split_part(n.file_name, '.', 1) AS dataset, n.n_lines,
  count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'header_repeat') AS n_header_repeats,
  count(*) FILTER (WHERE kind = 'good') AS n_records, count(*) FILTER (WHERE kind = 'ragged') AS n_ragged
FROM n JOIN k USING (file_name) GROUP BY n.file_name, n.n_lines
