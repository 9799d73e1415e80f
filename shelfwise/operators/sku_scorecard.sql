WITH ranked AS (
  SELECT sku, contribution_margin,
         (rank() OVER (ORDER BY contribution_margin) - 1 + (COUNT(*) OVER (PARTITION BY contribution_margin) + 1) / 2.0)
           / COUNT(*) OVER () AS pct
  FROM margins),
tier AS (
  SELECT sku, CASE WHEN contribution_margin < 0 THEN 'money_loser' WHEN pct >= 0.8 THEN 'top_performer'
                   WHEN pct >= 0.5 THEN 'solid_performer' WHEN pct >= 0.2 THEN 'marginal' ELSE 'poor_performer' END AS margin_tier
  FROM ranked),
age AS (
  SELECT sku, CASE WHEN isinf(days_of_supply) OR days_of_supply = 0 THEN 'no_sales' WHEN days_of_supply >= 180 THEN 'critical'
                   WHEN days_of_supply >= 90 THEN 'slow' WHEN days_of_supply >= 30 THEN 'normal' ELSE 'fast' END AS inventory_age_category
  FROM supply)
SELECT l.sku, p.product_name,
       CASE WHEN z OR c THEN 'red' WHEN l.l OR w THEN 'yellow' ELSE 'green' END AS status,
       CASE WHEN NOT (z OR l.l OR c) AND w THEN ['Underperforming new product']
            ELSE list_filter([CASE WHEN z THEN 'Zombie product' END, CASE WHEN l.l THEN 'Losing money' END,
                              CASE WHEN c THEN 'Critical slow mover' END], lambda x: x IS NOT NULL) END AS issues,
       s.score_key / (10.0 * s.n) AS composite_score, t.margin_tier, a.inventory_age_category, ll.performance_category
FROM lights l LEFT JOIN products p ON l.sku = p.sku LEFT JOIN zscored s ON l.sku = s.sku
LEFT JOIN tier t ON l.sku = t.sku LEFT JOIN age a ON l.sku = a.sku LEFT JOIN launch_labelled ll ON l.sku = ll.sku
