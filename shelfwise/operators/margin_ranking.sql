SELECT sku, product_name, category, revenue, contribution_margin, contribution_margin_pct,
       CAST(row_number() OVER (ORDER BY contribution_margin DESC, sku) AS INTEGER) AS rank,
       (rank() OVER (ORDER BY contribution_margin) - 1 + (COUNT(*) OVER (PARTITION BY contribution_margin) + 1) / 2.0)
         / COUNT(*) OVER () AS profit_percentile,
       CASE WHEN contribution_margin < 0 THEN 'money_loser'
            WHEN (rank() OVER (ORDER BY contribution_margin) - 1 + (COUNT(*) OVER (PARTITION BY contribution_margin) + 1) / 2.0) / COUNT(*) OVER () >= 0.8 THEN 'top_performer'
            WHEN (rank() OVER (ORDER BY contribution_margin) - 1 + (COUNT(*) OVER (PARTITION BY contribution_margin) + 1) / 2.0) / COUNT(*) OVER () >= 0.5 THEN 'solid_performer'
            WHEN (rank() OVER (ORDER BY contribution_margin) - 1 + (COUNT(*) OVER (PARTITION BY contribution_margin) + 1) / 2.0) / COUNT(*) OVER () >= 0.2 THEN 'marginal'
            ELSE 'poor_performer' END AS margin_tier
FROM margins
