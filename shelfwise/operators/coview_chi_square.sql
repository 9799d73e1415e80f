WITH m AS (SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT sku, COUNT(*) AS n FROM m GROUP BY sku),
tot AS (SELECT COUNT(DISTINCT session_id) AS big_n FROM m),
p AS (SELECT a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c FROM m a JOIN m b ON a.session_id = b.session_id AND a.sku < b.sku GROUP BY 1, 2),
x AS (SELECT p.sku1, p.sku2, CAST(t.big_n AS DOUBLE) AS nn, CAST(n1.n AS DOUBLE) AS n1, CAST(n2.n AS DOUBLE) AS n2, CAST(p.c AS DOUBLE) AS a, t.big_n
      FROM p JOIN n n1 ON p.sku1 = n1.sku JOIN n n2 ON p.sku2 = n2.sku CROSS JOIN tot t)
SELECT sku1, sku2, big_n AS sessions_total,
       CASE WHEN n1 * (nn - n1) * n2 * (nn - n2) <> 0
            THEN nn * power(a * (nn - n1 - n2 + a) - (n1 - a) * (n2 - a), 2) / (n1 * (nn - n1) * n2 * (nn - n2)) END AS chi_square,
       a * nn / (n1 * n2) AS lift
FROM x
