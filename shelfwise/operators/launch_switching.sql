WITH b AS (SELECT DISTINCT customer_id, sku, purchase_date AS d FROM buyer_lines WHERE sku IS NOT NULL AND purchase_date IS NOT NULL AND customer_id <> ''),
l AS (SELECT sku, launch_date AS t FROM products WHERE launch_date <= TIMESTAMP '2025-10-03 00:00:00'),
shared AS (
  SELECT DISTINCT n.sku AS new_sku, o.sku AS old_sku, n.customer_id, l.t
  FROM b n JOIN l ON n.sku = l.sku AND n.d BETWEEN l.t AND l.t + INTERVAL 90 DAY
  JOIN b o ON o.customer_id = n.customer_id AND o.sku <> n.sku AND o.d >= l.t - INTERVAL 90 DAY AND o.d < l.t),
s AS (
  SELECT *, EXISTS (SELECT 1 FROM b WHERE b.customer_id = x.customer_id AND b.sku = x.old_sku AND b.d BETWEEN x.t AND x.t + INTERVAL 90 DAY) AS stayed
  FROM shared x)
SELECT new_sku, old_sku, COUNT(*) AS shared_buyers, COUNT(*) FILTER (NOT stayed) AS switched_buyers,
       COUNT(*) FILTER (NOT stayed) / CAST(COUNT(*) AS DOUBLE) AS switch_rate
FROM s GROUP BY new_sku, old_sku
