SELECT 'daily_sales_summary' AS dataset, count(*) AS row_count, sum(total_revenue)::DECIMAL(22,2) AS total_amount
FROM summary_view
UNION ALL SELECT 'rep_performance', count(*), sum(actual_revenue)::DECIMAL(22,2) FROM rep_view
UNION ALL SELECT 'today_kpi', 1, coalesce(sum(revenue), 0)::DECIMAL(22,2) FROM priced WHERE sale_day = DATE '2025-03-19'
UNION ALL SELECT 'rep_targets', count(*), sum(revenue_target)::DECIMAL(22,2) FROM rep_targets
