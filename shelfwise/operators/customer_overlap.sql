WITH m AS (SELECT DISTINCT customer_id, sku FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT p.sku1, p.sku2, n1.n AS customers_sku1, n2.n AS customers_sku2, p.c AS overlap_count,
       p.c / CAST(n1.n + n2.n - p.c AS DOUBLE) AS overlap_pct
FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku
