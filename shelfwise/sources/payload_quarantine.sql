WITH tagged AS (
  SELECT 'shopify' AS platform, feed, landed_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END AS ok
  FROM shop_payloads
  UNION ALL
  SELECT 'woocommerce', feed, landed_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END
  FROM woo_payloads),
timed AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(payload, CASE WHEN platform = 'shopify' THEN '$.created_at' ELSE '$.date_created' END) END AS c
  FROM tagged)
SELECT platform, feed, landed_at,
       CASE WHEN NOT ok THEN 'unparseable' ELSE 'bad_created_at' END AS reason, payload
FROM timed
WHERE NOT ok
   OR (feed = 'orders' AND (c IS NULL OR CASE WHEN regexp_matches(c, '(Z|[+-]\d\d:?\d\d)$') THEN TRY_CAST(c AS TIMESTAMPTZ) IS NULL
                                              ELSE TRY_CAST(c AS TIMESTAMP) IS NULL END))
