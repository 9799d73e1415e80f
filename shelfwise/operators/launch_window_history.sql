WITH aged AS (
  SELECT s.sku, s.revenue, s.units, floor(epoch_us(s.date - p.launch_date) / 86400000000.0) AS age
  FROM sales_all s JOIN products p ON s.sku = p.sku
  WHERE p.launch_date IS NOT NULL AND s.date <= TIMESTAMP '2026-01-01 00:00:00'),
w AS (SELECT * FROM (VALUES (30), (60), (90)) v(win))
SELECT a.sku, CAST(w.win AS INTEGER) AS "window", CAST(SUM(a.revenue) AS DECIMAL(24,7)) AS revenue, CAST(SUM(a.units) AS BIGINT) AS units
FROM aged a JOIN w ON a.age >= 0 AND a.age <= w.win
GROUP BY a.sku, w.win
