SELECT COUNT(*) AS total_zombies, CAST(20 AS INTEGER) AS bottom_percentile,
       CAST(COALESCE(SUM(working_capital), 0) AS DECIMAL(24,7)) AS working_capital_freed,
       CAST(COALESCE(SUM(revenue), 0) * 12 AS DECIMAL(24,7)) AS annual_revenue_lost,
       CAST(COALESCE(SUM(profit), 0) * 12 AS DECIMAL(24,7)) AS annual_profit_lost,
       CAST(COALESCE(SUM(working_capital), 0) - COALESCE(SUM(profit), 0) * 12 AS DECIMAL(24,7)) AS net_benefit
FROM zombies
