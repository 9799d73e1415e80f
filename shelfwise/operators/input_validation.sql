WITH cols AS (
  SELECT 'order_lines' AS table_name, 'sku' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE sku IS NULL) AS null_count, COUNT(*) FILTER (WHERE regexp_matches(sku, '^\s*$')) AS blank_count FROM order_lines
  UNION ALL SELECT 'order_lines', 'date', COUNT(*), COUNT(*) FILTER (WHERE date IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'order_lines', 'revenue', COUNT(*), COUNT(*) FILTER (WHERE revenue IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'order_lines', 'units', COUNT(*), COUNT(*) FILTER (WHERE units IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'order_lines', 'fees', COUNT(*), COUNT(*) FILTER (WHERE fees IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'order_lines', 'shipping_cost', COUNT(*), COUNT(*) FILTER (WHERE shipping_cost IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'order_lines', 'returns', COUNT(*), COUNT(*) FILTER (WHERE returns IS NULL), NULL FROM order_lines
  UNION ALL SELECT 'stock_levels', 'sku', COUNT(*), COUNT(*) FILTER (WHERE sku IS NULL), COUNT(*) FILTER (WHERE regexp_matches(sku, '^\s*$')) FROM stock_levels
  UNION ALL SELECT 'stock_levels', 'quantity_on_hand', COUNT(*), COUNT(*) FILTER (WHERE quantity_on_hand IS NULL), NULL FROM stock_levels
  UNION ALL SELECT 'stock_levels', 'cost_per_unit', COUNT(*), COUNT(*) FILTER (WHERE cost_per_unit IS NULL), NULL FROM stock_levels
  UNION ALL SELECT 'stock_levels', 'days_of_supply', COUNT(*), COUNT(*) FILTER (WHERE days_of_supply IS NULL), NULL FROM stock_levels
  UNION ALL SELECT 'product_catalog', 'sku', COUNT(*), COUNT(*) FILTER (WHERE sku IS NULL), COUNT(*) FILTER (WHERE regexp_matches(sku, '^\s*$')) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'product_name', COUNT(*), COUNT(*) FILTER (WHERE product_name IS NULL), COUNT(*) FILTER (WHERE regexp_matches(product_name, '^\s*$')) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'category', COUNT(*), COUNT(*) FILTER (WHERE category IS NULL), COUNT(*) FILTER (WHERE regexp_matches(category, '^\s*$')) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'launch_date', COUNT(*), COUNT(*) FILTER (WHERE launch_date IS NULL), NULL FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'price', COUNT(*), COUNT(*) FILTER (WHERE price IS NULL), NULL FROM product_catalog
  UNION ALL SELECT 'buyer_lines', 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FILTER (WHERE regexp_matches(customer_id, '^\s*$')) FROM buyer_lines
  UNION ALL SELECT 'buyer_lines', 'sku', COUNT(*), COUNT(*) FILTER (WHERE sku IS NULL), COUNT(*) FILTER (WHERE regexp_matches(sku, '^\s*$')) FROM buyer_lines
  UNION ALL SELECT 'buyer_lines', 'purchase_date', COUNT(*), COUNT(*) FILTER (WHERE purchase_date IS NULL), NULL FROM buyer_lines
  UNION ALL SELECT 'view_log', 'sku', COUNT(*), COUNT(*) FILTER (WHERE sku IS NULL), COUNT(*) FILTER (WHERE regexp_matches(sku, '^\s*$')) FROM view_log
  UNION ALL SELECT 'view_log', 'date', COUNT(*), COUNT(*) FILTER (WHERE date IS NULL), NULL FROM view_log
  UNION ALL SELECT 'view_log', 'views', COUNT(*), COUNT(*) FILTER (WHERE views IS NULL), NULL FROM view_log
  UNION ALL SELECT 'view_log', 'sessions', COUNT(*), COUNT(*) FILTER (WHERE sessions IS NULL), NULL FROM view_log
  UNION ALL SELECT 'view_log', 'unique_visitors', COUNT(*), COUNT(*) FILTER (WHERE unique_visitors IS NULL), NULL FROM view_log
  UNION ALL SELECT 'view_log', 'session_id', COUNT(*), COUNT(*) FILTER (WHERE session_id IS NULL), COUNT(*) FILTER (WHERE regexp_matches(session_id, '^\s*$')) FROM view_log),
rep AS (
  SELECT 'order_lines' AS table_name, COUNT(*) AS total_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows FROM order_lines
  UNION ALL SELECT 'stock_levels', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_levels)) FROM stock_levels
  UNION ALL SELECT 'product_catalog', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_catalog)) FROM product_catalog
  UNION ALL SELECT 'buyer_lines', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM buyer_lines)) FROM buyer_lines
  UNION ALL SELECT 'view_log', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM view_log)) FROM view_log)
SELECT table_name, column_name, total_rows, null_count, CAST(blank_count AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS repeated_rows FROM cols
UNION ALL
SELECT table_name, '*', total_rows, 0, CAST(NULL AS BIGINT), repeated_rows FROM rep
