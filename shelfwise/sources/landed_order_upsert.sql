WITH tagged AS (
  SELECT 'shopify' AS platform, landed_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END AS ok
  FROM shop_payloads WHERE feed = 'orders'
  UNION ALL
  SELECT 'woocommerce', landed_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END
  FROM woo_payloads WHERE feed = 'orders'),
t AS (
  SELECT platform, landed_at, payload, TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS order_id,
         json_extract_string(payload, CASE WHEN platform = 'shopify' THEN '$.financial_status' ELSE '$.status' END) AS status,
         json_extract_string(payload, CASE WHEN platform = 'shopify' THEN '$.updated_at' ELSE '$.date_modified' END) AS u,
         json_extract_string(payload, CASE WHEN platform = 'shopify' THEN '$.created_at' ELSE '$.date_created' END) AS c,
         CAST(json_array_length(json_extract(payload, '$.line_items')) AS INTEGER) AS line_count
  FROM tagged WHERE ok),
v AS (
  SELECT platform, order_id, landed_at, payload, status, line_count,
         CASE WHEN regexp_matches(u, '(Z|[+-]\d\d:?\d\d)$') THEN CAST(TRY_CAST(u AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
              ELSE TRY_CAST(u AS TIMESTAMP) END AS updated_at,
         CASE WHEN regexp_matches(c, '(Z|[+-]\d\d:?\d\d)$') THEN CAST(TRY_CAST(c AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
              ELSE TRY_CAST(c AS TIMESTAMP) END AS created_at
  FROM t WHERE order_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY platform, order_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, payload DESC) AS rn,
         COUNT(DISTINCT payload) OVER (PARTITION BY platform, order_id) AS versions,
         MAX(landed_at) OVER (PARTITION BY platform, order_id) AS last_landed_at
  FROM v)
SELECT platform, order_id, status, created_at, updated_at, line_count, versions, last_landed_at
FROM ranked WHERE rn = 1
