SELECT CAST(row_number() OVER (ORDER BY contribution_margin, sku) AS INTEGER) AS position,
       sku, product_name, revenue, contribution_margin, contribution_margin_pct
FROM margins WHERE contribution_margin < 0
