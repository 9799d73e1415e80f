SELECT CAST(row_number() OVER (ORDER BY days_of_supply DESC, sku) AS INTEGER) AS position,
       sku, days_of_supply, inventory_value, units_per_day,
       CASE WHEN days_of_supply >= 365 THEN 'critical' ELSE 'high' END AS urgency
FROM supply WHERE days_of_supply >= 180
