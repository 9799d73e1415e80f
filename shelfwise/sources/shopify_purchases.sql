WITH o AS (
  SELECT landed_at, payload FROM shop_payloads
  WHERE feed = 'orders' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
t AS (
  SELECT landed_at, payload, TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
         json_extract_string(payload, '$.updated_at') AS u, json_extract_string(payload, '$.created_at') AS c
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
  WHERE rn = 1 AND created BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'),
items AS (
  SELECT id, created, TRY_CAST(json_extract(payload, '$.customer.id') AS BIGINT) AS cid,
         unnest(from_json(json_extract(payload, '$.line_items'), '[{"sku": "VARCHAR"}]')) AS item
  FROM latest)
SELECT CASE WHEN cid IS NULL OR cid = 0 THEN 'guest_' || CAST(id AS VARCHAR) ELSE CAST(cid AS VARCHAR) END AS customer_id,
       item.sku AS sku, created AS purchase_date
FROM items
