WITH p AS (
  SELECT DISTINCT payload FROM shop_payloads
  WHERE feed = 'inventory_levels' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END)
SELECT json_extract_string(payload, '$.sku') AS sku,
       CAST(COALESCE(TRY_CAST(json_extract_string(payload, '$.available') AS BIGINT), 0) AS BIGINT) AS quantity_on_hand,
       CAST(0 AS DECIMAL(24,7)) AS cost_per_unit, CAST(NULL AS DOUBLE) AS days_of_supply
FROM p
