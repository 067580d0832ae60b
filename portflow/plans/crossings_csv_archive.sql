-- All crossings without their time of receipt; text that stands for a missing value and coordinates that aren't finite are NULL.
WITH missing(tokens) AS (SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                                 '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
SELECT if(list_contains(tokens, port_name), NULL, port_name) AS port_name, if(list_contains(tokens, state), NULL, state) AS state, port_code,
       if(list_contains(tokens, border), NULL, border) AS border, if(list_contains(tokens, date), NULL, date) AS date,
       if(list_contains(tokens, measure), NULL, measure) AS measure, value,
       if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude
FROM crossing_counts, missing
