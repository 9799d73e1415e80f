WITH aged AS (
  SELECT s.sku, s.revenue, s.units, floor(epoch_us(s.date - p.launch_date) / 86400000000.0) AS age
  FROM sales s JOIN products p ON s.sku = p.sku WHERE p.launch_date IS NOT NULL),
w AS (SELECT * FROM (VALUES (30), (60), (90)) v(win)),
ws AS (
  SELECT a.sku, w.win, SUM(a.revenue) AS revenue, SUM(a.units) AS units
  FROM aged a JOIN w ON a.age >= 0 AND a.age <= w.win GROUP BY a.sku, w.win),
q AS (
  SELECT win,
         quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS revenue_p50, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS revenue_p75,
         quantile_cont(CAST(revenue AS DOUBLE), 0.9) AS revenue_p90, quantile_cont(CAST(units AS DOUBLE), 0.5) AS units_p50,
         quantile_cont(CAST(units AS DOUBLE), 0.75) AS units_p75, quantile_cont(CAST(units AS DOUBLE), 0.9) AS units_p90
  FROM ws GROUP BY win)
SELECT CAST(w.win AS INTEGER) AS "window", revenue_p50, revenue_p75, revenue_p90, units_p50, units_p75, units_p90
FROM w LEFT JOIN q ON w.win = q.win
