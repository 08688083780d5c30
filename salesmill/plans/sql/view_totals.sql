SELECT view_name, row_count, total_orders::BIGINT AS total_orders, total_revenue::DECIMAL(22,2) AS total_revenue,
       total_profit::DECIMAL(22,2) AS total_profit
FROM (
    SELECT 'daily_sales_summary' AS view_name, count(*) AS row_count, sum(total_orders) AS total_orders,
           sum(total_revenue) AS total_revenue, sum(total_profit) AS total_profit
    FROM summary_view
    UNION ALL
    SELECT 'rep_performance', count(*), sum(total_orders), sum(actual_revenue), sum(actual_profit) FROM rep_view
    UNION ALL
    SELECT 'today_kpi', 1, count(*), coalesce(sum(revenue), 0), coalesce(sum(profit), 0)
    FROM priced
    WHERE sale_day = (SELECT today FROM calendar)
)
