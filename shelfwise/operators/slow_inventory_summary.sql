SELECT (SELECT COUNT(*) FROM supply) AS total_skus_analyzed,
       COUNT(*) AS slow_movers_count,
       CAST(COALESCE(SUM(inventory_value), 0) AS DECIMAL(24,7)) AS total_slow_inventory_value,
       CAST(180 AS INTEGER) AS threshold_days
FROM supply WHERE days_of_supply >= 180
