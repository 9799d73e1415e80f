WITH prod AS (
  SELECT DISTINCT payload FROM woo_payloads
  WHERE feed = 'products' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
var AS (
  SELECT DISTINCT payload FROM woo_payloads
  WHERE feed = 'variations' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END),
p AS (
  SELECT CAST(json_extract(payload, '$.id') AS BIGINT) AS id, json_extract_string(payload, '$.sku') AS sku,
         json_extract_string(payload, '$.regular_price') AS price, json_extract_string(payload, '$.stock_quantity') AS stock,
         CAST(COALESCE(json_array_length(json_extract(payload, '$.variations')), 0) AS BIGINT) AS nvar,
         json_extract(payload, '$.variations') AS vars
  FROM prod),
v AS (
  SELECT CAST(json_extract(payload, '$.product_id') AS BIGINT) AS pid, CAST(json_extract(payload, '$.id') AS BIGINT) AS vid,
         json_extract_string(payload, '$.sku') AS sku, json_extract_string(payload, '$.regular_price') AS price,
         json_extract_string(payload, '$.stock_quantity') AS stock
  FROM var),
listed AS (SELECT p.id AS pid, CAST(unnest(from_json(p.vars, '["BIGINT"]')) AS BIGINT) AS vid FROM p WHERE p.nvar > 0),
rows AS (
  SELECT sku, price, stock FROM p WHERE nvar <= 0
  UNION ALL
  SELECT v.sku, v.price, v.stock FROM listed l JOIN v ON l.pid = v.pid AND l.vid = v.vid)
SELECT sku, CAST(COALESCE(TRY_CAST(stock AS BIGINT), 0) AS BIGINT) AS quantity_on_hand,
       CAST(COALESCE(TRY_CAST(trim(price) AS DECIMAL(24,7)), 0) AS DECIMAL(24,7)) AS cost_per_unit,
       CAST(NULL AS DOUBLE) AS days_of_supply
FROM rows
