WITH page AS (
    (${sliced_dashboard})
    UNION ALL BY NAME
    SELECT 'reps' AS visual, rep_id, rep_name, sale_month, revenue_target, unit_target,
           actual_revenue AS total_revenue, target_achieved_pct
    FROM rep_view
    WHERE lower(strip_accents(rtrim(region, ' '))) IN ('north', 'west')
    UNION ALL BY NAME
    SELECT 'today' AS visual, today AS sale_day, orders_today AS total_orders, revenue_today AS total_revenue,
           avg_order_value::DOUBLE AS avg_order_value, profit_today, "returns"
    FROM (${today_kpi})
)
SELECT visual, sale_day, channel, category, sub_category, region, rep_id, rep_name, sale_month, revenue_target,
       unit_target, total_orders, total_revenue, avg_order_value, profit_margin_pct, target_achieved_pct,
       profit_today, "returns"
FROM page
