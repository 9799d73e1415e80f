SELECT DISTINCT session_id, sku FROM views WHERE session_id IS NOT NULL AND sku IS NOT NULL
