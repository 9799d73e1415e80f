SELECT *, CASE WHEN isinf(days_of_supply) OR days_of_supply = 0 THEN 'no_sales'
               WHEN days_of_supply >= 180 THEN 'critical'
               WHEN days_of_supply >= 90 THEN 'slow'
               WHEN days_of_supply >= 30 THEN 'normal' ELSE 'fast' END AS inventory_age_category
FROM supply
