SELECT COUNT(*) AS new_products_count,
       COUNT(*) FILTER (WHERE performance_category IN ('underperforming', 'poor')) AS underperformers_count,
       COUNT(*) FILTER (WHERE overall_score >= 0.7) AS winners_count
FROM launch_labelled
