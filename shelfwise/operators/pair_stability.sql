WITH periods AS (
  SELECT i, TIMESTAMP '2026-01-01 00:00:00' - i * INTERVAL 30 DAY AS last, TIMESTAMP '2026-01-01 00:00:00' - (i * 30 + 90) * INTERVAL 1 DAY AS first
  FROM range(10) t(i)),
members AS (
  SELECT DISTINCT 'cannibalization' AS kind, i, customer_id AS basket, sku FROM buyer_lines JOIN periods ON purchase_date BETWEEN first AND last
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bundle', i, session_id, sku FROM view_log JOIN periods ON date BETWEEN first AND last
  WHERE session_id IS NOT NULL AND sku IS NOT NULL),
n AS (SELECT kind, i, sku, COUNT(*) AS n FROM members GROUP BY ALL),
p AS (
  SELECT a.kind, a.i, a.sku AS sku1, b.sku AS sku2, COUNT(*) AS c
  FROM members a JOIN members b ON a.kind = b.kind AND a.i = b.i AND a.basket = b.basket AND a.sku < b.sku GROUP BY ALL),
s AS (
  SELECT p.kind, p.i, p.sku1, p.sku2,
         CASE p.kind WHEN 'bundle' THEN (p.c / CAST(a.n AS DOUBLE) + p.c / CAST(b.n AS DOUBLE)) / 2 ELSE p.c / CAST(a.n + b.n - p.c AS DOUBLE) END AS score
  FROM p JOIN n a ON a.kind = p.kind AND a.i = p.i AND a.sku = p.sku1 JOIN n b ON b.kind = p.kind AND b.i = p.i AND b.sku = p.sku2)
SELECT kind, sku1, sku2, COUNT(*) AS periods_held, AVG(score) AS mean_score, bool_or(i = 0) AS holds_now
FROM s WHERE score >= CASE kind WHEN 'bundle' THEN 0.7 ELSE 0.85 END
GROUP BY kind, sku1, sku2 HAVING COUNT(*) >= 6
