WITH m AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2),
a AS (SELECT p.sku1, p.sku2, p.c AS co_views, (p.c / CAST(n1.n AS DOUBLE) + p.c / CAST(n2.n AS DOUBLE)) / 2 AS correlation
      FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku),
b AS (
  SELECT a.*, r1.revenue AS revenue1, r1.revenue_mean AS revenue_mean1, r1.units AS units1,
         r2.revenue AS revenue2, r2.revenue_mean AS revenue_mean2, r2.units AS units2,
         CAST(r1.revenue + r2.revenue AS DECIMAL(24,7)) AS combined_revenue
  FROM a LEFT JOIN rollup r1 ON a.sku1 = r1.sku LEFT JOIN rollup r2 ON a.sku2 = r2.sku
  WHERE a.correlation >= 0.7)
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, combined_revenue DESC NULLS LAST, sku1, sku2) AS INTEGER) AS position,
       sku1, sku2, co_views, correlation, revenue1, revenue_mean1, units1, revenue2, revenue_mean2, units2, combined_revenue
FROM b
