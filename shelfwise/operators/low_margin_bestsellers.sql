WITH q AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.7) AS revenue_cutoff FROM margins)
SELECT sku, revenue, contribution_margin, contribution_margin_pct, revenue_cutoff
FROM margins CROSS JOIN q
WHERE CAST(revenue AS DOUBLE) > revenue_cutoff AND contribution_margin_pct < 0.1
