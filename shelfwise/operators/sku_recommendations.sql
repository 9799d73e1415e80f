WITH z AS (SELECT sku, row_number() OVER (ORDER BY composite_score, sku) AS rn FROM zombies),
f1 AS (
  SELECT 0 AS src, 0 AS ord, 'high' AS priority, CAST([] AS VARCHAR[]) AS skus FROM (SELECT 1) t WHERE (SELECT COUNT(*) FROM zombies) > 0
  UNION ALL SELECT 0, rn, 'high', [sku] FROM z WHERE rn <= 10),
slow AS (
  SELECT sku, CASE WHEN days_of_supply >= 365 THEN 'critical' ELSE 'high' END AS urgency,
         row_number() OVER (ORDER BY days_of_supply DESC, sku) AS rn
  FROM supply WHERE days_of_supply >= 180),
f2 AS (
  SELECT 1 AS src, 0 AS ord, 'critical' AS priority, CAST([] AS VARCHAR[]) AS skus FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM slow WHERE urgency = 'critical')
  UNION ALL SELECT 1, 1, 'high', CAST([] AS VARCHAR[]) FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM slow WHERE urgency = 'high')
  UNION ALL SELECT 1, 1 + rn, urgency, [sku] FROM slow WHERE rn <= 10),
cm AS (SELECT DISTINCT customer_id, sku FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
cn AS (SELECT sku, COUNT(*) AS n FROM cm GROUP BY sku),
cp AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM cm a JOIN cm b ON a.customer_id = b.customer_id AND a.sku < b.sku GROUP BY 1, 2),
pairs AS (
  SELECT sku1, sku2, overlap_pct, row_number() OVER (ORDER BY overlap_pct DESC, sku1, sku2) AS rn
  FROM (SELECT cp.sku1, cp.sku2, cp.c / CAST(n1.n + n2.n - cp.c AS DOUBLE) AS overlap_pct
        FROM cp JOIN cn n1 ON cp.sku1 = n1.sku JOIN cn n2 ON cp.sku2 = n2.sku) o
  WHERE overlap_pct >= 0.85),
f3 AS (
  SELECT 2 AS src, 0 AS ord, 'high' AS priority, CAST([] AS VARCHAR[]) AS skus FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM pairs)
  UNION ALL SELECT 2, rn, CASE WHEN overlap_pct >= 0.9 THEN 'high' ELSE 'medium' END, [sku1, sku2] FROM pairs WHERE rn <= 10),
weak AS (
  SELECT sku, overall_score, row_number() OVER (ORDER BY overall_score, sku) AS rn
  FROM launch_labelled WHERE performance_category IN ('underperforming', 'poor')),
f4 AS (
  SELECT 3 AS src, 0 AS ord, 'low' AS priority, CAST([] AS VARCHAR[]) AS skus FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM launch_labelled WHERE performance_category = 'winner')
  UNION ALL SELECT 3, 1, 'high', CAST([] AS VARCHAR[]) FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM weak)
  UNION ALL SELECT 3, 1 + rn, CASE WHEN overall_score < 0.3 THEN 'high' ELSE 'medium' END, [sku] FROM weak WHERE rn <= 10),
vm AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
vn AS (SELECT sku, COUNT(*) AS n FROM vm GROUP BY sku),
vp AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM vm a JOIN vm b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2),
bund AS (
  SELECT sku1, sku2, row_number() OVER (ORDER BY correlation DESC, combined_revenue DESC NULLS LAST, sku1, sku2) AS rn
  FROM (SELECT vp.sku1, vp.sku2, (vp.c / CAST(n1.n AS DOUBLE) + vp.c / CAST(n2.n AS DOUBLE)) / 2 AS correlation,
               CAST(r1.revenue + r2.revenue AS DECIMAL(24,7)) AS combined_revenue
        FROM vp JOIN vn n1 ON vp.sku1 = n1.sku JOIN vn n2 ON vp.sku2 = n2.sku
        LEFT JOIN rollup r1 ON vp.sku1 = r1.sku LEFT JOIN rollup r2 ON vp.sku2 = r2.sku) b
  WHERE correlation >= 0.7),
f5 AS (
  SELECT 4 AS src, 0 AS ord, 'medium' AS priority, CAST([] AS VARCHAR[]) AS skus FROM (SELECT 1) t WHERE EXISTS (SELECT 1 FROM bund)
  UNION ALL SELECT 4, rn, 'medium', [sku1, sku2] FROM bund WHERE rn <= 10),
feed AS (
  SELECT skus, CAST(row_number() OVER (ORDER BY CASE priority WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 ELSE 4 END, src, ord) AS INTEGER) AS position
  FROM (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3 UNION ALL SELECT * FROM f4 UNION ALL SELECT * FROM f5) u),
named AS (SELECT DISTINCT unnest(skus) AS sku, position FROM feed),
per AS (SELECT sku, list(position ORDER BY position) AS positions FROM named GROUP BY sku)
SELECT l.sku, CASE WHEN l.z OR l.c THEN 'red' WHEN l.l OR l.w THEN 'yellow' ELSE 'green' END AS status,
       COALESCE(per.positions, CAST([] AS INTEGER[])) AS recommendation_positions
FROM lights l LEFT JOIN per ON l.sku = per.sku
