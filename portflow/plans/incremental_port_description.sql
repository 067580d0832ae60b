-- Description rows whose copies differ once later deliveries are added and those of December 2025 withdrawn.
WITH d AS (
  SELECT p.port_name AS long_name, c.port_name AS short_name, c.state, c.port_code,
         count(*) FILTER (WHERE received_at < TIMESTAMP '2026-01-01') AS old_copies,
         count(*) FILTER (WHERE received_at < TIMESTAMP '2025-12-01' OR received_at >= TIMESTAMP '2026-01-01') AS new_copies
  FROM crossing_counts c JOIN port_trade p ON c.port_code = p.port GROUP BY ALL)
SELECT * FROM d WHERE old_copies <> new_copies
