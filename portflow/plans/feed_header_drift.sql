-- Each file's header against its dataset's expected column list.
WITH f AS (
  SELECT file_name, split_part(file_name, '.', 1) AS dataset,
    max(CASE WHEN line_no = 1 THEN line END) AS first_line,
    coalesce(bool_or(ends_with(line, chr(13))), false) AS crlf
  FROM feed_lines GROUP BY file_name),
h AS (
  SELECT *, starts_with(first_line, chr(65279)) AS has_bom,
    string_split(regexp_replace(regexp_replace(first_line, '^' || chr(65279), ''), chr(13) || '$', ''), ',') AS hdr,
    CASE dataset
      WHEN 'crossings' THEN ['Port Name','State','Port Code','Border','Date','Measure','Value','Latitude','Longitude','Point']
      WHEN 'ports' THEN ['PORT','PORT NAME','YEAR','TOTAL','FOREIGN','DOMESTIC','IMPORTS','EXPORTS','LATITUDE1','LONGITUDE1']
      ELSE CAST([] AS VARCHAR[]) END AS expected
  FROM f)
SELECT file_name, dataset,
  CASE WHEN hdr = expected THEN 'same' WHEN list_sort(hdr) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS status,
  list_filter(expected, lambda x: NOT list_contains(hdr, x)) AS missing_columns,
  list_filter(hdr, lambda x: NOT list_contains(expected, x)) AS extra_columns,
  has_bom, crlf
FROM h
