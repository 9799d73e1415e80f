SELECT CAST(row_number() OVER (ORDER BY overall_score, sku) AS INTEGER) AS position,
       sku, product_name, overall_score, performance_category
FROM launch_labelled WHERE performance_category IN ('underperforming', 'poor')
