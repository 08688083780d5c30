WITH fed_facts AS (
    SELECT * FROM sale_facts
    UNION ALL BY NAME
    SELECT * EXCLUDE (looked_up, burst_id, line_no, revenue, profit) FROM accepted_lines WHERE looked_up
)
SELECT dataset, date_trunc('month', day)::DATE AS sale_month, count(*) AS row_count, sum(orders)::BIGINT AS total_orders,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM (
    -- The shared relations once more, over the sales with the feed.
    WITH sale_facts AS (FROM fed_facts)
    FROM (
        ${shared_relations}
        SELECT 'sale_facts' AS dataset, sale_day AS day, 1 AS orders, revenue, profit FROM priced
        UNION ALL
        SELECT 'stream_today_kpi', sale_day, count(*), sum(revenue), sum(profit) FROM priced GROUP BY sale_day
        UNION ALL
        SELECT 'stream_daily_summary', sale_day, total_orders, total_revenue, total_profit FROM summary_view
        UNION ALL
        SELECT 'stream_rep_performance', sale_month::DATE, total_orders, actual_revenue, actual_profit FROM rep_view
    )
)
GROUP BY ALL
