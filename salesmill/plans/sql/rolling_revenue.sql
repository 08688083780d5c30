WITH daily AS (
    SELECT channel_key, sale_day, sum(revenue) AS revenue FROM matched GROUP BY ALL
),
grid AS (
    SELECT channel_key, channel,
           unnest((SELECT generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY) FROM daily))::DATE AS sale_day
    FROM (SELECT channel_key, min(channel) AS channel FROM matched GROUP BY channel_key)
)
SELECT g.channel, g.sale_day,
       coalesce(sum(revenue) FILTER (d.sale_day = g.sale_day), 0)::DECIMAL(22,2) AS day_revenue,
       coalesce(sum(revenue) FILTER (d.sale_day > g.sale_day - 7), 0)::DECIMAL(22,2) AS revenue_7d,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue_90d
FROM grid g
LEFT JOIN daily d ON d.channel_key = g.channel_key AND d.sale_day BETWEEN g.sale_day - 89 AND g.sale_day
GROUP BY g.channel, g.sale_day
