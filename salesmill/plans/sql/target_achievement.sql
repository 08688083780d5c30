SELECT report_month, sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(target)::DECIMAL(22,2) AS total_target_revenue,
       coalesce(100 * sum(revenue) / nullif(sum(target), 0), 0) AS target_achievement_pct
FROM (
    SELECT sale_month AS report_month, revenue, NULL AS target FROM matched
    UNION ALL
    SELECT sale_month, NULL, month_target FROM month_targets
)
GROUP BY ROLLUP (report_month)
