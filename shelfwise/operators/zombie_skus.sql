WITH m AS (
  SELECT COALESCE(r.sku, i.sku) AS sku, p.product_name,
         CAST(COALESCE(r.revenue, 0) AS DECIMAL(24,7)) AS revenue, CAST(COALESCE(r.units, 0) AS BIGINT) AS units,
         CAST(COALESCE(r.revenue, 0) - COALESCE(r.fees, 0) - COALESCE(r.shipping_cost, 0) AS DECIMAL(24,7)) AS profit,
         CAST(COALESCE(i.quantity_on_hand, 0) AS BIGINT) AS quantity_on_hand,
         CAST(COALESCE(i.quantity_on_hand, 0) * COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) AS working_capital
  FROM rollup r FULL OUTER JOIN inventory i ON r.sku = i.sku LEFT JOIN products p ON COALESCE(r.sku, i.sku) = p.sku),
s AS (
  SELECT *,
         2 * (2 * (rank() OVER (ORDER BY revenue) - 1) + COUNT(*) OVER (PARTITION BY revenue) + 1)
       + 2 * (2 * (rank() OVER (ORDER BY profit) - 1) + COUNT(*) OVER (PARTITION BY profit) + 1)
       + (2 * (rank() OVER (ORDER BY units) - 1) + COUNT(*) OVER (PARTITION BY units) + 1) AS score_key,
         COUNT(*) OVER () AS n
  FROM m),
a AS (SELECT *, row_number() OVER (ORDER BY score_key) - 1 AS idx, COUNT(*) OVER () AS active FROM s
      WHERE revenue > 0 OR quantity_on_hand > 0),
cut AS (SELECT score_key AS cutoff FROM a WHERE idx = CAST(floor(0.2 * (active - 1)) AS BIGINT))
SELECT sku, product_name, revenue, units, profit,
       CASE WHEN revenue > 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0 END AS profit_margin,
       quantity_on_hand, working_capital, score_key / (10.0 * n) AS composite_score, 'zombie' AS status
FROM a CROSS JOIN cut WHERE score_key <= cutoff
