SELECT *, CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - launch_date) / 86400000000.0) AS BIGINT) AS days_since_launch
FROM products WHERE launch_date >= TIMESTAMP '2025-10-03 00:00:00'
