WITH cm AS (SELECT DISTINCT customer_id, sku FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
cn AS (SELECT sku, COUNT(*) AS n FROM cm GROUP BY sku),
cp AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM cm a JOIN cm b ON a.customer_id = b.customer_id AND a.sku < b.sku GROUP BY 1, 2),
flagged AS (SELECT cp.* FROM cp JOIN cn n1 ON cp.sku1 = n1.sku JOIN cn n2 ON cp.sku2 = n2.sku
            WHERE cp.c / CAST(n1.n + n2.n - cp.c AS DOUBLE) >= 0.85),
vm AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
vn AS (SELECT sku, COUNT(*) AS n FROM vm GROUP BY sku),
vp AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM vm a JOIN vm b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2),
bundles AS (
  SELECT CAST(CAST(CAST(r1.revenue + r2.revenue AS DECIMAL(24,7)) * 0.90 AS DECIMAL(24,7)) * vp.c * 0.15 AS DECIMAL(24,7)) AS potential_revenue
  FROM vp JOIN vn n1 ON vp.sku1 = n1.sku JOIN vn n2 ON vp.sku2 = n2.sku
  LEFT JOIN rollup r1 ON vp.sku1 = r1.sku LEFT JOIN rollup r2 ON vp.sku2 = r2.sku
  WHERE (vp.c / CAST(n1.n AS DOUBLE) + vp.c / CAST(n2.n AS DOUBLE)) / 2 >= 0.7)
SELECT DATE '2026-01-01' AS report_date, 'demo' AS source,
       (SELECT COUNT(*) FROM zombies) AS zombie_products,
       CAST((SELECT COALESCE(SUM(working_capital), 0) FROM zombies) AS DECIMAL(24,7)) AS capital_freed,
       (SELECT COUNT(*) FROM margins WHERE contribution_margin > 0) AS profitable_skus,
       (SELECT COUNT(*) FROM margins WHERE contribution_margin < 0) AS losing_skus,
       (SELECT COUNT(*) FROM supply WHERE days_of_supply >= 180) AS slow_movers,
       (SELECT COUNT(*) FROM flagged) AS cannibalization_pairs,
       (SELECT COUNT(*) FROM launch_labelled) AS new_products,
       (SELECT COUNT(*) FROM launch_labelled WHERE performance_category IN ('underperforming', 'poor')) AS underperforming_new,
       (SELECT COUNT(*) FROM bundles) AS bundle_opportunities,
       CAST((SELECT COALESCE(SUM(potential_revenue), 0) FROM bundles) AS DECIMAL(24,7)) AS potential_bundle_revenue,
       CAST((SELECT COALESCE(SUM(contribution_margin), 0) FROM margins) AS DECIMAL(24,7)) AS total_profit
