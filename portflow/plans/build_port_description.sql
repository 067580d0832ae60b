-- Port description: every (crossing row, port report) pair with the same code.
SELECT p.port_name AS long_name, c.port_name AS short_name, c.state, c.port_code
FROM crossing_counts c
JOIN port_trade p ON c.port_code = p.port
