SELECT CAST(row_number() OVER (ORDER BY s.score_key, s.sku) AS INTEGER) AS position,
       s.sku, s.product_name, s.revenue, s.profit, s.units, s.score_key / (10.0 * s.n) AS composite_score,
       CASE WHEN s.sku IN (SELECT sku FROM zombies) THEN 'Zombie' ELSE 'Active' END AS label
FROM zscored s
ORDER BY s.score_key, s.sku
LIMIT 100
