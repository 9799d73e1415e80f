-- Normalized inputs of the default run: as_of 2026-01-01 00:00:00, 90 days back.
sales_all AS (
  SELECT sku, date,
         CAST(COALESCE(revenue, 0) AS DECIMAL(24,7)) AS revenue,
         CAST(COALESCE(units, 0) AS BIGINT) AS units,
         CAST(COALESCE(fees, 0) AS DECIMAL(24,7)) AS fees,
         CAST(COALESCE(shipping_cost, 0) AS DECIMAL(24,7)) AS shipping_cost,
         CAST(COALESCE(returns, 0) AS DECIMAL(24,7)) AS returns
  FROM order_lines),
sales AS (
  SELECT * FROM sales_all
  WHERE date BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'),
inventory AS (
  SELECT sku, CAST(SUM(COALESCE(quantity_on_hand, 0)) AS BIGINT) AS quantity_on_hand,
         CAST(MAX(COALESCE(cost_per_unit, 0)) AS DECIMAL(24,7)) AS cost_per_unit
  FROM stock_levels WHERE sku IS NOT NULL GROUP BY sku),
products AS (
  SELECT sku, product_name, category, launch_date, CAST(COALESCE(price, 0) AS DECIMAL(24,7)) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY launch_date NULLS LAST,
               product_name NULLS LAST, category NULLS LAST, price NULLS LAST) AS rn
        FROM product_catalog WHERE sku IS NOT NULL) p
  WHERE rn = 1),
purchases AS (
  SELECT * FROM buyer_lines
  WHERE purchase_date BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'),
views AS (
  SELECT * FROM view_log
  WHERE date BETWEEN TIMESTAMP '2025-10-03 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'),
rollup AS (
  SELECT sku, CAST(SUM(revenue) AS DECIMAL(24,7)) AS revenue, CAST(SUM(units) AS BIGINT) AS units,
         CAST(SUM(fees) AS DECIMAL(24,7)) AS fees, CAST(SUM(shipping_cost) AS DECIMAL(24,7)) AS shipping_cost,
         CAST(SUM(returns) AS DECIMAL(24,7)) AS returns, AVG(CAST(revenue AS DOUBLE)) AS revenue_mean,
         COUNT(*) AS line_count, MIN(date) AS first_sale, MAX(date) AS last_sale
  FROM sales WHERE sku IS NOT NULL GROUP BY sku)
,
-- Per-SKU contribution margin of sold SKUs.
margins AS (
  SELECT sku, product_name, category, price, revenue, units, fees, shipping_cost, returns,
         CAST(cpu AS DECIMAL(24,7)) AS cost_per_unit, cogs, return_cost, total_costs,
         CAST(revenue - total_costs AS DECIMAL(24,7)) AS contribution_margin,
         CASE WHEN revenue > 0 THEN CAST(revenue - total_costs AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0 END AS contribution_margin_pct,
         CASE WHEN units > 0 THEN CAST(revenue - total_costs AS DOUBLE) / units ELSE 0 END AS profit_per_unit
  FROM (SELECT *, CAST(fees + shipping_cost + cogs + return_cost AS DECIMAL(24,7)) AS total_costs
        FROM (SELECT r.*, p.product_name, p.category, p.price, COALESCE(i.cost_per_unit, 0) AS cpu,
                     CAST(r.units * COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) AS cogs,
                     CAST(r.returns * 0.5 AS DECIMAL(24,7)) AS return_cost
              FROM rollup r LEFT JOIN inventory i ON r.sku = i.sku LEFT JOIN products p ON r.sku = p.sku) c) t),
-- Sales pace and days of supply of sold or stocked SKUs.
span AS (
  SELECT GREATEST(COALESCE(CAST(floor(epoch_us(MAX(date) - MIN(date)) / 86400000000.0) AS BIGINT), 1), 1) AS span_days FROM sales),
velocity AS (
  SELECT COALESCE(r.sku, i.sku) AS sku, p.product_name, p.category, p.price, r.revenue,
         COALESCE(r.units, 0) AS units, COALESCE(i.quantity_on_hand, 0) AS quantity_on_hand,
         CAST(COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) AS cost_per_unit, s.span_days,
         COALESCE(r.units, 0) / CAST(s.span_days AS DOUBLE) AS units_per_day,
         CAST(r.revenue AS DOUBLE) / s.span_days AS revenue_per_day,
         CASE WHEN COALESCE(i.quantity_on_hand, 0) > 0 THEN COALESCE(r.units, 0) / CAST(i.quantity_on_hand AS DOUBLE) ELSE 0 END AS inventory_turnover
  FROM rollup r FULL OUTER JOIN inventory i ON r.sku = i.sku
  LEFT JOIN products p ON COALESCE(r.sku, i.sku) = p.sku CROSS JOIN span s),
supply AS (
  SELECT sku, quantity_on_hand, units_per_day,
         CASE WHEN units_per_day > 0 THEN quantity_on_hand / units_per_day ELSE CAST('infinity' AS DOUBLE) END AS days_of_supply,
         CAST(quantity_on_hand * cost_per_unit AS DECIMAL(24,7)) AS inventory_value
  FROM velocity)
,
-- Discontinuation candidates: exact doubled-rank sums, cutoff at index floor(0.2 (m - 1)) of active SKUs.
zmetrics AS (
  SELECT COALESCE(r.sku, i.sku) AS sku, p.product_name,
         CAST(COALESCE(r.revenue, 0) AS DECIMAL(24,7)) AS revenue, CAST(COALESCE(r.units, 0) AS BIGINT) AS units,
         CAST(COALESCE(r.revenue, 0) - COALESCE(r.fees, 0) - COALESCE(r.shipping_cost, 0) AS DECIMAL(24,7)) AS profit,
         CAST(COALESCE(i.quantity_on_hand, 0) AS BIGINT) AS quantity_on_hand,
         CAST(COALESCE(i.quantity_on_hand, 0) * COALESCE(i.cost_per_unit, 0) AS DECIMAL(24,7)) AS working_capital
  FROM rollup r FULL OUTER JOIN inventory i ON r.sku = i.sku LEFT JOIN products p ON COALESCE(r.sku, i.sku) = p.sku),
zscored AS (
  SELECT *,
         2 * (2 * (rank() OVER (ORDER BY revenue) - 1) + COUNT(*) OVER (PARTITION BY revenue) + 1)
       + 2 * (2 * (rank() OVER (ORDER BY profit) - 1) + COUNT(*) OVER (PARTITION BY profit) + 1)
       + (2 * (rank() OVER (ORDER BY units) - 1) + COUNT(*) OVER (PARTITION BY units) + 1) AS score_key,
         COUNT(*) OVER () AS n
  FROM zmetrics),
zactive AS (
  SELECT *, row_number() OVER (ORDER BY score_key) - 1 AS idx, COUNT(*) OVER () AS active FROM zscored
  WHERE revenue > 0 OR quantity_on_hand > 0),
zombies AS (
  SELECT *, score_key / (10.0 * n) AS composite_score,
         CASE WHEN revenue > 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) ELSE 0 END AS profit_margin
  FROM zactive
  WHERE score_key <= (SELECT score_key FROM zactive WHERE idx = CAST(floor(0.2 * (active - 1)) AS BIGINT))),
-- Launch scores of new products against the 30/60/90-day benchmarks.
launch_aged AS (
  SELECT s.sku, s.revenue, s.units, floor(epoch_us(s.date - p.launch_date) / 86400000000.0) AS age
  FROM sales s JOIN products p ON s.sku = p.sku WHERE p.launch_date IS NOT NULL),
launch_windows AS (SELECT * FROM (VALUES (30), (60), (90)) v(win)),
launch_ws AS (
  SELECT a.sku, w.win, SUM(a.revenue) AS revenue, SUM(a.units) AS units
  FROM launch_aged a JOIN launch_windows w ON a.age >= 0 AND a.age <= w.win GROUP BY a.sku, w.win),
launch_q AS (
  SELECT win, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS r50, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS r75,
         quantile_cont(CAST(units AS DOUBLE), 0.5) AS u50, quantile_cont(CAST(units AS DOUBLE), 0.75) AS u75
  FROM launch_ws GROUP BY win),
launch_new AS (
  SELECT sku, product_name, CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - launch_date) / 86400000000.0) AS BIGINT) AS days_since_launch
  FROM products WHERE launch_date >= TIMESTAMP '2025-10-03 00:00:00'),
launch_scored AS (
  SELECT n.sku, n.product_name,
         0.6 * AVG(CASE WHEN q.r50 > 0 AND q.r75 > 0 THEN LEAST(CAST(COALESCE(ws.revenue, 0) AS DOUBLE) / q.r75, 1.0) ELSE 0.0 END)
       + 0.4 * AVG(CASE WHEN q.u50 > 0 AND q.u75 > 0 THEN LEAST(CAST(COALESCE(ws.units, 0) AS DOUBLE) / q.u75, 1.0) ELSE 0.0 END) AS overall_score
  FROM launch_new n CROSS JOIN launch_windows w LEFT JOIN launch_ws ws ON n.sku = ws.sku AND w.win = ws.win
  LEFT JOIN launch_q q ON w.win = q.win
  GROUP BY n.sku, n.product_name),
launch_labelled AS (
  SELECT *, CASE WHEN overall_score >= 0.8 THEN 'winner' WHEN overall_score >= 0.6 THEN 'solid'
                 WHEN overall_score >= 0.4 THEN 'underperforming' ELSE 'poor' END AS performance_category
  FROM launch_scored),
-- Status per SKU in play.
lights AS (
  SELECT u.sku,
         u.sku IN (SELECT sku FROM zombies) AS z,
         u.sku IN (SELECT sku FROM margins WHERE contribution_margin < 0) AS l,
         u.sku IN (SELECT sku FROM supply WHERE days_of_supply >= 365) AS c,
         u.sku IN (SELECT sku FROM launch_labelled WHERE performance_category IN ('underperforming', 'poor')) AS w
  FROM (SELECT sku FROM sales WHERE sku IS NOT NULL UNION SELECT sku FROM inventory UNION SELECT sku FROM launch_new) u)
