WITH m AS (SELECT DISTINCT customer_id, sku FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.sku < b.sku GROUP BY 1, 2),
o AS (SELECT p.sku1, p.sku2, p.c / CAST(n1.n + n2.n - p.c AS DOUBLE) AS overlap_pct
      FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku),
f AS (SELECT o.overlap_pct, LEAST(COALESCE(r1.revenue, 0), COALESCE(r2.revenue, 0)) AS risk
      FROM o LEFT JOIN rollup r1 ON o.sku1 = r1.sku LEFT JOIN rollup r2 ON o.sku2 = r2.sku WHERE o.overlap_pct >= 0.85),
s AS (SELECT COUNT(DISTINCT sku) AS s FROM m)
SELECT CAST(COALESCE(SUM(risk), 0) AS DECIMAL(24,7)) AS total_revenue_at_risk,
       COALESCE(AVG(overlap_pct), 0) AS average_overlap,
       CAST(COALESCE(SUM(risk), 0) * 0.20 AS DECIMAL(24,7)) AS potential_consolidation_savings,
       COUNT(overlap_pct) AS cannibalization_pairs_count, COUNT(overlap_pct) AS high_risk_pairs,
       CAST(ANY_VALUE(s.s) * (ANY_VALUE(s.s) - 1) / 2 AS BIGINT) AS total_pairs_analyzed
FROM s LEFT JOIN f ON TRUE
