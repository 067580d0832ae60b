-- Quarantined rows whose month is written as 2024-01, January 2024 or Jan 24.
WITH q AS (SELECT *, lower(trim(date, ' ')) AS t, year(received_at AT TIME ZONE 'UTC') AS ry, month(received_at AT TIME ZONE 'UTC') AS rm FROM crossing_counts WHERE port_code IS NOT NULL AND value >= 0),
p AS (SELECT *, ['january','february','march','april','may','june','july','august','september','october','november','december'] AS names,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-(0[1-9]|1[0-2])') THEN TRY_CAST(substr(t, 6, 2) AS INTEGER)
       WHEN regexp_full_match(t, '[a-z]+ [0-9]{4}') AND NOT regexp_full_match(t, '[a-z]{3} [0-9]{4}') THEN list_position(names, split_part(t, ' ', 1))
       WHEN regexp_full_match(t, '[a-z]{3} [0-9]{2}') THEN list_position(list_transform(names, lambda x: x[1:3]), split_part(t, ' ', 1)) END AS mm FROM q),
y AS (SELECT *, CASE WHEN t LIKE '____-__' THEN TRY_CAST(substr(t, 1, 4) AS INTEGER)
       WHEN regexp_full_match(t, '[a-z]+ [0-9]{4}') THEN TRY_CAST(split_part(t, ' ', 2) AS INTEGER)
       ELSE (SELECT max(c) FROM range(1, 3000) AS s(c) WHERE c % 100 = TRY_CAST(split_part(t, ' ', 2) AS INTEGER) AND (c < ry OR c = ry AND mm <= rm)) END AS yy FROM p WHERE mm > 0)
SELECT port_name, state, port_code, border, upper(names[mm][1:1]) || names[mm][2:3] || ' ' || lpad(CAST(yy AS VARCHAR), 4, '0') AS date, date AS original_date, measure, value, latitude, longitude, received_at FROM y
