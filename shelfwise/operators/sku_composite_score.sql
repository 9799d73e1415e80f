WITH m AS (
  SELECT COALESCE(r.sku, i.sku) AS sku, COALESCE(r.revenue, 0) AS revenue, COALESCE(r.units, 0) AS units,
         COALESCE(r.revenue, 0) - COALESCE(r.fees, 0) - COALESCE(r.shipping_cost, 0) AS profit
  FROM rollup r FULL OUTER JOIN inventory i ON r.sku = i.sku),
r AS (
  SELECT sku,
         (rank() OVER (ORDER BY revenue) - 1 + (COUNT(*) OVER (PARTITION BY revenue) + 1) / 2.0) / COUNT(*) OVER () AS revenue_pct,
         (rank() OVER (ORDER BY profit) - 1 + (COUNT(*) OVER (PARTITION BY profit) + 1) / 2.0) / COUNT(*) OVER () AS profit_pct,
         (rank() OVER (ORDER BY units) - 1 + (COUNT(*) OVER (PARTITION BY units) + 1) / 2.0) / COUNT(*) OVER () AS units_pct
  FROM m)
SELECT sku, revenue_pct, profit_pct, units_pct, 0.4 * revenue_pct + 0.4 * profit_pct + 0.2 * units_pct AS composite_score
FROM r
