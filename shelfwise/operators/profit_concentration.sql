WITH top AS (SELECT contribution_margin FROM margins ORDER BY contribution_margin DESC, sku LIMIT 30),
t AS (SELECT CAST(SUM(contribution_margin) AS DECIMAL(24,7)) AS top_margin FROM top),
a AS (SELECT CAST(COALESCE(SUM(contribution_margin), 0) AS DECIMAL(24,7)) AS total_margin, COUNT(*) AS n FROM margins)
SELECT top_margin, total_margin,
       CASE WHEN total_margin > 0 THEN 100.0 * CAST(top_margin AS DOUBLE) / CAST(total_margin AS DOUBLE) ELSE 0 END AS concentration_pct
FROM t CROSS JOIN a WHERE n > 30
