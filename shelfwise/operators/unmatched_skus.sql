WITH cat AS (SELECT DISTINCT sku FROM product_catalog WHERE sku IS NOT NULL),
stk AS (SELECT DISTINCT sku FROM stock_levels WHERE sku IS NOT NULL),
src AS (
  SELECT sku, 'order_lines' AS source_table, 'product_catalog' AS missing_from FROM order_lines
  UNION ALL SELECT sku, 'buyer_lines', 'product_catalog' FROM buyer_lines
  UNION ALL SELECT sku, 'view_log', 'product_catalog' FROM view_log
  UNION ALL SELECT sku, 'stock_levels', 'product_catalog' FROM stock_levels
  UNION ALL SELECT sku, 'order_lines', 'stock_levels' FROM order_lines)
SELECT sku, source_table, missing_from, COUNT(*) AS rows
FROM src
WHERE sku IS NOT NULL
  AND ((missing_from = 'product_catalog' AND sku NOT IN (SELECT sku FROM cat))
    OR (missing_from = 'stock_levels' AND sku NOT IN (SELECT sku FROM stk)))
GROUP BY sku, source_table, missing_from
