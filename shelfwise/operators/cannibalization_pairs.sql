WITH m AS (SELECT DISTINCT customer_id, sku FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.sku < b.sku GROUP BY 1, 2),
o AS (SELECT p.sku1, p.sku2, p.c AS overlap_count, p.c / CAST(n1.n + n2.n - p.c AS DOUBLE) AS overlap_pct
      FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku),
f AS (
  SELECT o.*, COALESCE(r1.revenue, 0) AS revenue1, COALESCE(r1.units, 0) AS units1,
         COALESCE(r2.revenue, 0) AS revenue2, COALESCE(r2.units, 0) AS units2
  FROM o LEFT JOIN rollup r1 ON o.sku1 = r1.sku LEFT JOIN rollup r2 ON o.sku2 = r2.sku
  WHERE o.overlap_pct >= 0.85)
SELECT CAST(row_number() OVER (ORDER BY overlap_pct DESC, sku1, sku2) AS INTEGER) AS position,
       sku1, sku2, overlap_count, overlap_pct, CAST(revenue1 AS DECIMAL(24,7)) AS revenue1, CAST(units1 AS BIGINT) AS units1,
       CAST(revenue2 AS DECIMAL(24,7)) AS revenue2, CAST(units2 AS BIGINT) AS units2,
       CASE WHEN revenue1 >= revenue2 THEN sku1 ELSE sku2 END AS stronger_sku,
       CASE WHEN revenue1 >= revenue2 THEN sku2 ELSE sku1 END AS weaker_sku,
       CAST(LEAST(revenue1, revenue2) AS DECIMAL(24,7)) AS revenue_at_risk
FROM f
