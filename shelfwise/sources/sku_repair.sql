WITH k AS (
  SELECT DISTINCT sku, translate(trim(sku, chr(32) || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS bare
  FROM product_catalog WHERE sku IS NOT NULL),
c AS (
  SELECT t AS table_name, sku, COUNT(*) AS row_count,
         translate(trim(sku, chr(32) || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS bare
  FROM (SELECT 'order_lines' AS t, sku FROM order_lines UNION ALL SELECT 'stock_levels', sku FROM stock_levels
        UNION ALL SELECT 'buyer_lines', sku FROM buyer_lines UNION ALL SELECT 'view_log', sku FROM view_log) u
  WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM k) GROUP BY t, sku)
SELECT c.table_name, c.sku, CASE WHEN COUNT(*) = 1 THEN MIN(k.sku) END AS catalogue_sku, COUNT(*) AS candidates, c.row_count
FROM c JOIN k ON c.bare = k.bare WHERE c.bare <> '' GROUP BY c.table_name, c.sku, c.row_count
