WITH seen AS (SELECT DISTINCT sku, date, COALESCE(unique_visitors, 0) AS visitors FROM views WHERE sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS sessions FROM seen GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS co_views
  FROM seen a JOIN seen b ON a.date = b.date AND a.visitors = b.visitors AND a.sku < b.sku GROUP BY 1, 2),
m AS (
  SELECT p.*, (p.co_views / CAST(n1.sessions AS DOUBLE) + p.co_views / CAST(n2.sessions AS DOUBLE)) / 2 AS correlation
  FROM pairs p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku)
SELECT m.sku1, m.sku2, m.co_views, m.correlation, CAST(r1.revenue + r2.revenue AS DECIMAL(24,7)) AS combined_revenue,
       m.correlation >= 0.70 AS is_opportunity
FROM m LEFT JOIN rollup r1 ON m.sku1 = r1.sku LEFT JOIN rollup r2 ON m.sku2 = r2.sku
