WITH added AS (
    ${message_sales}
),
together AS (
    SELECT sale_date, channel, status, revenue, profit, NULL AS message_id FROM matched
    UNION ALL
    SELECT sale_date, channel, status, revenue, profit, message_id FROM added
)
SELECT sale_date::DATE AS sale_day, min(channel) AS channel, min(status) AS status,
       count(*) AS total_orders, count(message_id) AS added_orders,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM together
GROUP BY sale_day, lower(strip_accents(rtrim(channel, ' '))), lower(strip_accents(rtrim(status, ' ')))
