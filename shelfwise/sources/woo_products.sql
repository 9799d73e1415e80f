WITH prod AS (
  SELECT DISTINCT payload FROM woo_payloads
  WHERE feed = 'products' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
var AS (
  SELECT DISTINCT payload FROM woo_payloads
  WHERE feed = 'variations' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
p AS (
  SELECT CAST(json_extract(payload, '$.id') AS BIGINT) AS id, json_extract_string(payload, '$.sku') AS sku,
         json_extract_string(payload, '$.regular_price') AS price, json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.date_created') AS created,
         array_to_string(list_transform(from_json(json_extract(payload, '$.categories'), '[{"name": "VARCHAR"}]'), lambda c: c.name), ', ') AS category,
         CAST(COALESCE(json_array_length(json_extract(payload, '$.variations')), 0) AS BIGINT) AS nvar,
         json_extract(payload, '$.variations') AS vars
  FROM prod),
v AS (
  SELECT CAST(json_extract(payload, '$.product_id') AS BIGINT) AS pid, CAST(json_extract(payload, '$.id') AS BIGINT) AS vid,
         json_extract_string(payload, '$.sku') AS sku, json_extract_string(payload, '$.regular_price') AS price
  FROM var),
listed AS (
  SELECT p.id AS pid, p.name, p.category, p.created, CAST(unnest(from_json(p.vars, '["BIGINT"]')) AS BIGINT) AS vid
  FROM p WHERE p.nvar > 0),
rows AS (
  SELECT sku, price, name, category, created FROM p WHERE nvar <= 0
  UNION ALL
  SELECT v.sku, v.price, l.name, l.category, l.created FROM listed l JOIN v ON l.pid = v.pid AND l.vid = v.vid)
SELECT sku, name AS product_name, category,
       CASE WHEN regexp_matches(created, '(Z|[+-]\d\d:?\d\d)$')
            THEN CAST(TRY_CAST(created AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
            ELSE TRY_CAST(created AS TIMESTAMP) END AS launch_date,
       CAST(COALESCE(TRY_CAST(trim(price) AS DECIMAL(24,7)), 0) AS DECIMAL(24,7)) AS price
FROM rows
