-- Port reports breaking each tonnage rule, per port and year.
WITH r AS (
  SELECT port, year, 'null_total' AS rule FROM port_trade WHERE total IS NULL
  UNION ALL SELECT port, year, 'zero_total' FROM port_trade WHERE total = 0
  UNION ALL SELECT port, year, 'parts_mismatch' FROM port_trade WHERE "foreign" + domestic <> total
  UNION ALL SELECT port, year, 'trade_mismatch' FROM port_trade WHERE imports + exports <> "foreign"
  UNION ALL SELECT port, year, 'negative_part' FROM port_trade WHERE "foreign" < 0 OR domestic < 0 OR imports < 0 OR exports < 0
  UNION ALL SELECT port, year, 'part_above_total' FROM port_trade WHERE total > 0 AND ("foreign" > total OR domestic > total OR imports > total OR exports > total)
  UNION ALL SELECT port, year, 'null_component' FROM port_trade WHERE "foreign" IS NULL OR domestic IS NULL OR imports IS NULL OR exports IS NULL)
SELECT port, year, rule, count(*) AS n_rows FROM r GROUP BY ALL
