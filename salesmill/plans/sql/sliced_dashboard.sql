WITH sliced AS (
    SELECT * FROM matched WHERE region_key IN ('north', 'west')
),
visuals AS (
    SELECT 'cards' AS visual, count(*) AS orders, sum(revenue) AS revenue, sum(profit) AS profit FROM sliced
    UNION ALL BY NAME
    SELECT 'trend' AS visual, sale_day, min(channel) AS channel,
           count(*) AS orders, sum(revenue) AS revenue, sum(profit) AS profit
    FROM sliced GROUP BY sale_day, channel_key
    UNION ALL BY NAME
    SELECT 'category' AS visual, min(category) AS category, min(sub_category) AS sub_category,
           count(*) AS orders, sum(revenue) AS revenue, sum(profit) AS profit
    FROM sliced GROUP BY category_key, sub_category_key
    UNION ALL BY NAME
    SELECT 'region' AS visual, min(region) AS region, count(*) AS orders, sum(revenue) AS revenue, sum(profit) AS profit
    FROM sliced GROUP BY region_key
)
SELECT visual, sale_day, channel, category, sub_category, region, nullif(orders, 0) AS total_orders,
       revenue::DECIMAL(22,2) AS total_revenue, coalesce(revenue / orders, 0) AS avg_order_value,
       coalesce(100 * profit / nullif(revenue, 0), 0) AS profit_margin_pct
FROM visuals
