-- Nearest principal port of each crossing site (brute force over all pairs).
WITH s AS (SELECT DISTINCT port_code, latitude, longitude FROM crossing_counts WHERE port_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT DISTINCT port, latitude1, longitude1 FROM port_trade WHERE port IS NOT NULL AND latitude1 IS NOT NULL AND longitude1 IS NOT NULL),
d AS (SELECT s.port_code, s.latitude, s.longitude, p.port, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(p.latitude1) - radians(s.latitude)) / 2), 2) + cos(radians(s.latitude)) * cos(radians(p.latitude1)) * pow(sin((radians(p.longitude1) - radians(s.longitude)) / 2), 2)))) AS distance_km FROM s, p)
SELECT port_code, latitude, longitude, port AS nearest_port, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY port_code, latitude, longitude ORDER BY distance_km, port) = 1
