SELECT sale_day, min(channel) AS channel, sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM matched
GROUP BY sale_day, channel_key
