WITH p AS (
  SELECT DISTINCT payload FROM shop_payloads
  WHERE feed = 'products' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
v AS (
  SELECT json_extract_string(payload, '$.title') AS title, json_extract(payload, '$.tags') AS tags,
         json_extract_string(payload, '$.created_at') AS created_at,
         unnest(from_json(json_extract(payload, '$.variants'), '[{"sku": "VARCHAR", "price": "VARCHAR"}]')) AS var
  FROM p)
SELECT var.sku AS sku, title AS product_name,
       CASE WHEN json_type(tags) = 'ARRAY' THEN array_to_string(from_json(tags, '["VARCHAR"]'), ', ')
            ELSE json_extract_string(tags, '$') END AS category,
       CASE WHEN regexp_matches(created_at, '(Z|[+-]\d\d:?\d\d)$')
            THEN CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
            ELSE TRY_CAST(created_at AS TIMESTAMP) END AS launch_date,
       CAST(COALESCE(TRY_CAST(trim(var.price) AS DECIMAL(24,7)), 0) AS DECIMAL(24,7)) AS price
FROM v
