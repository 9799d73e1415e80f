WITH m AS (
  SELECT COALESCE(r.sku, i.sku) AS sku,
         COALESCE(r.revenue, 0) AS revenue, COALESCE(r.units, 0) AS units,
         COALESCE(r.fees, 0) AS fees, COALESCE(r.shipping_cost, 0) AS shipping_cost,
         COALESCE(i.quantity_on_hand, 0) AS quantity_on_hand, COALESCE(i.cost_per_unit, 0) AS cost_per_unit
  FROM rollup r FULL OUTER JOIN inventory i ON r.sku = i.sku)
SELECT m.sku, p.product_name, p.category, p.launch_date,
       CAST(m.revenue AS DECIMAL(24,7)) AS revenue, CAST(m.units AS BIGINT) AS units,
       CAST(m.fees AS DECIMAL(24,7)) AS fees, CAST(m.shipping_cost AS DECIMAL(24,7)) AS shipping_cost,
       CAST(m.quantity_on_hand AS BIGINT) AS quantity_on_hand, CAST(m.cost_per_unit AS DECIMAL(24,7)) AS cost_per_unit,
       CAST(m.revenue - m.fees - m.shipping_cost AS DECIMAL(24,7)) AS profit,
       CASE WHEN m.revenue > 0 THEN CAST(m.revenue - m.fees - m.shipping_cost AS DOUBLE) / CAST(m.revenue AS DOUBLE) ELSE 0 END AS profit_margin,
       CAST(m.quantity_on_hand * m.cost_per_unit AS DECIMAL(24,7)) AS working_capital,
       CASE WHEN m.units > 0 THEN CAST(m.revenue AS DOUBLE) / m.units ELSE 0 END AS revenue_per_unit,
       CAST(m.units AS BIGINT) AS velocity_score
FROM m LEFT JOIN products p ON m.sku = p.sku
