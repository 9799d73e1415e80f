SELECT sku, quantity_on_hand, cost_per_unit, CAST(NULL AS DOUBLE) AS days_of_supply FROM inventory
