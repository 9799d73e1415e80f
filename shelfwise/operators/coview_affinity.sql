WITH m AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT p.sku1, p.sku2, n1.n AS views_sku1, n2.n AS views_sku2, p.c AS co_views,
       p.c / CAST(n1.n AS DOUBLE) AS correlation_1_to_2, p.c / CAST(n2.n AS DOUBLE) AS correlation_2_to_1,
       (p.c / CAST(n1.n AS DOUBLE) + p.c / CAST(n2.n AS DOUBLE)) / 2 AS correlation
FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku
