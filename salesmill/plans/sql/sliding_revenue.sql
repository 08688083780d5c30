SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, min(channel) AS channel,
       count(*) AS total_orders, sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, sale_date) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM priced)
GROUP BY window_start, channel_key
