SELECT category, COUNT(*) AS sku_count, CAST(SUM(revenue) AS DECIMAL(24,7)) AS revenue,
       CAST(SUM(contribution_margin) AS DECIMAL(24,7)) AS contribution_margin,
       COUNT(*) FILTER (WHERE contribution_margin < 0) AS losing_skus,
       CASE WHEN SUM(revenue) > 0 THEN CAST(SUM(contribution_margin) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) ELSE 0 END AS margin_pct
FROM margins GROUP BY category
