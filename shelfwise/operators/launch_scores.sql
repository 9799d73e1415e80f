WITH aged AS (
  SELECT s.sku, s.revenue, s.units, floor(epoch_us(s.date - p.launch_date) / 86400000000.0) AS age
  FROM sales s JOIN products p ON s.sku = p.sku WHERE p.launch_date IS NOT NULL),
w AS (SELECT * FROM (VALUES (30), (60), (90)) v(win)),
ws AS (
  SELECT a.sku, w.win, SUM(a.revenue) AS revenue, SUM(a.units) AS units
  FROM aged a JOIN w ON a.age >= 0 AND a.age <= w.win GROUP BY a.sku, w.win),
q AS (
  SELECT win, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS r50, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS r75,
         quantile_cont(CAST(units AS DOUBLE), 0.5) AS u50, quantile_cont(CAST(units AS DOUBLE), 0.75) AS u75
  FROM ws GROUP BY win),
np AS (
  SELECT sku, product_name, CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - launch_date) / 86400000000.0) AS BIGINT) AS days_since_launch
  FROM products WHERE launch_date >= TIMESTAMP '2025-10-03 00:00:00'),
per AS (
  SELECT np.sku, np.product_name, np.days_since_launch, w.win,
         CAST(COALESCE(ws.revenue, 0) AS DECIMAL(24,7)) AS revenue, CAST(COALESCE(ws.units, 0) AS BIGINT) AS units,
         CASE WHEN q.r50 > 0 AND q.r75 > 0 THEN LEAST(CAST(COALESCE(ws.revenue, 0) AS DOUBLE) / q.r75, 1.0) ELSE 0.0 END AS rs,
         CASE WHEN q.u50 > 0 AND q.u75 > 0 THEN LEAST(CAST(COALESCE(ws.units, 0) AS DOUBLE) / q.u75, 1.0) ELSE 0.0 END AS us
  FROM np CROSS JOIN w LEFT JOIN ws ON np.sku = ws.sku AND w.win = ws.win LEFT JOIN q ON w.win = q.win),
wide AS (
  SELECT sku, product_name, days_since_launch,
         MAX(revenue) FILTER (WHERE win = 30) AS "30_revenue", MAX(units) FILTER (WHERE win = 30) AS "30_units",
         MAX(rs) FILTER (WHERE win = 30) AS "30_revenue_score", MAX(us) FILTER (WHERE win = 30) AS "30_units_score",
         MAX(revenue) FILTER (WHERE win = 60) AS "60_revenue", MAX(units) FILTER (WHERE win = 60) AS "60_units",
         MAX(rs) FILTER (WHERE win = 60) AS "60_revenue_score", MAX(us) FILTER (WHERE win = 60) AS "60_units_score",
         MAX(revenue) FILTER (WHERE win = 90) AS "90_revenue", MAX(units) FILTER (WHERE win = 90) AS "90_units",
         MAX(rs) FILTER (WHERE win = 90) AS "90_revenue_score", MAX(us) FILTER (WHERE win = 90) AS "90_units_score",
         0.6 * AVG(rs) + 0.4 * AVG(us) AS overall_score
  FROM per GROUP BY sku, product_name, days_since_launch)
SELECT *, CASE WHEN overall_score IS NULL THEN 'insufficient_data' WHEN overall_score >= 0.8 THEN 'winner'
               WHEN overall_score >= 0.6 THEN 'solid' WHEN overall_score >= 0.4 THEN 'underperforming' ELSE 'poor' END AS performance_category
FROM wide
