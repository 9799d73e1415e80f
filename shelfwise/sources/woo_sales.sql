WITH o AS (
  SELECT landed_at, payload FROM woo_payloads
  WHERE feed = 'orders' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
t AS (
  SELECT landed_at, payload, TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
         json_extract_string(payload, '$.date_modified') AS u, json_extract_string(payload, '$.date_created') AS c
  FROM o),
v AS (
  SELECT id, landed_at, payload,
         CASE WHEN regexp_matches(u, '(Z|[+-]\d\d:?\d\d)$') THEN CAST(TRY_CAST(u AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
              ELSE TRY_CAST(u AS TIMESTAMP) END AS upd,
         CASE WHEN regexp_matches(c, '(Z|[+-]\d\d:?\d\d)$') THEN CAST(TRY_CAST(c AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
              ELSE TRY_CAST(c AS TIMESTAMP) END AS created
  FROM t WHERE id IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upd DESC NULLS LAST, landed_at DESC, payload DESC) AS rn FROM v) x
  WHERE rn = 1 AND json_extract_string(payload, '$.status') = 'completed' AND created BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'),
items AS (
  SELECT id, created,
         COALESCE(TRY_CAST(trim(json_extract_string(payload, '$.shipping_total')) AS DECIMAL(24,7)), 0) AS ship,
         json_array_length(json_extract(payload, '$.line_items')) AS n,
         unnest(from_json(json_extract(payload, '$.line_items'), '[{"sku": "VARCHAR", "total": "VARCHAR", "quantity": "BIGINT"}]')) AS item
  FROM latest),
lines AS (
  SELECT id, item.sku AS sku, created, COALESCE(item.quantity, 0) AS units,
         CAST(COALESCE(TRY_CAST(trim(item.total) AS DECIMAL(24,7)), 0) AS DECIMAL(24,7)) AS revenue,
         CAST(ship / n AS DECIMAL(24,7)) AS shipping_cost
  FROM items)
SELECT id AS order_id, sku, created AS date, revenue, CAST(units AS BIGINT) AS units,
       CAST(revenue * 0.029 + 0.30 AS DECIMAL(24,7)) AS fees, shipping_cost, CAST(0 AS DECIMAL(24,7)) AS returns
FROM lines
