WITH t AS (
  SELECT sku, concat_ws('; ',
           CASE WHEN revenue = 0 THEN 'No revenue' WHEN revenue < 100 THEN 'Very low revenue' END,
           CASE WHEN profit < 0 THEN 'Negative profit' WHEN profit_margin < 0.1 THEN 'Low profit margin' END,
           CASE WHEN units = 0 THEN 'No units sold' WHEN units < 5 THEN 'Very slow moving' END,
           CASE WHEN quantity_on_hand > 0 AND units = 0 THEN 'Dead inventory' END) AS r
  FROM zombies)
SELECT sku, CASE WHEN r = '' THEN 'Bottom performer' ELSE r END AS reasons FROM t
