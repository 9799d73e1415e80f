WITH periods AS (SELECT * FROM (VALUES (30), (90), (365)) v(days_back)),
lines AS (
  SELECT p.days_back, s.* FROM sales_all s JOIN periods p
    ON s.date BETWEEN TIMESTAMP '2026-01-01 00:00:00' - to_days(p.days_back) AND TIMESTAMP '2026-01-01 00:00:00'
  WHERE s.sku IS NOT NULL),
r AS (
  SELECT days_back, sku, CAST(SUM(revenue) AS DECIMAL(24,7)) AS revenue, CAST(SUM(units) AS BIGINT) AS units,
         SUM(fees) AS fees, SUM(shipping_cost) AS shipping_cost, SUM(returns) AS returns
  FROM lines GROUP BY days_back, sku),
c AS (
  SELECT r.*, CAST(revenue - (CAST(fees AS DECIMAL(24,7)) + CAST(shipping_cost AS DECIMAL(24,7))
         + CAST(units * COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) + CAST(CAST(returns AS DECIMAL(24,7)) * 0.5 AS DECIMAL(24,7))) AS DECIMAL(24,7)) AS contribution_margin
  FROM r LEFT JOIN inventory i ON r.sku = i.sku)
SELECT CAST(days_back AS INTEGER) AS days_back, sku, revenue, units, contribution_margin,
       CASE WHEN revenue > 0 THEN CAST(contribution_margin AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0 END AS contribution_margin_pct
FROM c
