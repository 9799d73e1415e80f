WITH m AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2),
a AS (SELECT p.sku1, p.sku2, p.c AS co_views, (p.c / CAST(n1.n AS DOUBLE) + p.c / CAST(n2.n AS DOUBLE)) / 2 AS correlation
      FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku),
b AS (
  SELECT CAST(CAST(CAST(r1.revenue + r2.revenue AS DECIMAL(24,7)) * 0.90 AS DECIMAL(24,7)) * a.co_views * 0.15 AS DECIMAL(24,7)) AS potential_revenue
  FROM a LEFT JOIN rollup r1 ON a.sku1 = r1.sku LEFT JOIN rollup r2 ON a.sku2 = r2.sku
  WHERE a.correlation >= 0.7)
SELECT 'zombies' AS kpi, (SELECT COUNT(*) FROM zombies) AS count,
       CAST((SELECT COALESCE(SUM(working_capital), 0) FROM zombies) AS DECIMAL(24,7)) AS amount
UNION ALL
SELECT 'money_losers', (SELECT COUNT(*) FROM margins WHERE contribution_margin < 0),
       CAST(abs((SELECT COALESCE(SUM(contribution_margin), 0) FROM margins WHERE contribution_margin < 0)) AS DECIMAL(24,7))
UNION ALL
SELECT 'slow_movers', (SELECT COUNT(*) FROM supply WHERE days_of_supply >= 180),
       CAST((SELECT COALESCE(SUM(inventory_value), 0) FROM supply WHERE days_of_supply >= 180) AS DECIMAL(24,7))
UNION ALL
SELECT 'bundles', (SELECT COUNT(*) FROM b), CAST((SELECT COALESCE(SUM(potential_revenue), 0) FROM b) AS DECIMAL(24,7))
