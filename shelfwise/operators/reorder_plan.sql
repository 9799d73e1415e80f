SELECT v.sku, v.product_name, CAST(v.quantity_on_hand AS BIGINT) AS quantity_on_hand, s.days_of_supply,
       CAST((90 * v.units + v.span_days - 1) // v.span_days - v.quantity_on_hand AS BIGINT) AS reorder_units,
       CAST(((90 * v.units + v.span_days - 1) // v.span_days - v.quantity_on_hand) * v.cost_per_unit AS DECIMAL(24,7)) AS reorder_cost
FROM velocity v JOIN supply s ON v.sku = s.sku
WHERE v.units > 0 AND v.quantity_on_hand * v.span_days < 30 * v.units
  AND v.sku IN (SELECT sku FROM products)
  AND v.sku NOT IN (SELECT sku FROM zombies)
  AND v.sku NOT IN (SELECT sku FROM margins WHERE contribution_margin < 0)
