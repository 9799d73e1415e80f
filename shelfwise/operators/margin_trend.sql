WITH r AS (
  SELECT sku, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(revenue) AS DECIMAL(24,7)) AS revenue,
         CAST(SUM(units) AS BIGINT) AS units, SUM(fees) AS fees, SUM(shipping_cost) AS shipping_cost, SUM(returns) AS returns
  FROM sales_all
  WHERE sku IS NOT NULL AND date >= TIMESTAMP '2025-01-01 00:00:00' AND date < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1, 2),
c AS (
  SELECT r.*, CAST(revenue - (CAST(fees AS DECIMAL(24,7)) + CAST(shipping_cost AS DECIMAL(24,7))
         + CAST(units * COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) + CAST(CAST(returns AS DECIMAL(24,7)) * 0.5 AS DECIMAL(24,7))) AS DECIMAL(24,7)) AS contribution_margin
  FROM r LEFT JOIN inventory i ON r.sku = i.sku),
runs AS (
  SELECT *, COUNT(*) FILTER (contribution_margin >= 0) OVER (PARTITION BY sku ORDER BY month) AS run FROM c)
SELECT sku, month, revenue, units, contribution_margin,
       CASE WHEN revenue > 0 THEN CAST(contribution_margin AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0 END AS contribution_margin_pct,
       COUNT(*) FILTER (contribution_margin < 0) OVER (PARTITION BY sku, run ORDER BY month) AS losing_months
FROM runs
