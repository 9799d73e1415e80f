SELECT COUNT(*) AS total_skus,
       COUNT(*) FILTER (WHERE contribution_margin > 0) AS profitable_skus,
       COUNT(*) FILTER (WHERE contribution_margin < 0) AS losing_skus,
       CAST(COALESCE(SUM(contribution_margin), 0) AS DECIMAL(24,7)) AS total_profit,
       CAST(COALESCE(SUM(contribution_margin) FILTER (WHERE contribution_margin < 0), 0) AS DECIMAL(24,7)) AS total_losses
FROM margins
