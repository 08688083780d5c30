SELECT sale_month,
       CASE WHEN region_key IS NOT NULL THEN min(region) END AS region,
       CASE WHEN category_key IS NOT NULL THEN min(category) END AS category,
       CASE WHEN channel_key IS NOT NULL THEN min(channel) END AS channel,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_units,
       coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS profit_margin_pct,
       sum(revenue) / count(*) AS avg_order_value
FROM matched
GROUP BY CUBE (sale_month, region_key, category_key, channel_key)
HAVING count(*) > 0
