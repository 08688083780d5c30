WITH hourly AS (
    SELECT date_trunc('hour', sale_date) AS began, sum(revenue) AS revenue FROM matched GROUP BY ALL
)
SELECT began + INTERVAL 1 HOUR AS checked_at,
       (sum(revenue) OVER (ORDER BY began))::DECIMAL(22,2) AS total_revenue,
       coalesce(sum(revenue) OVER (PARTITION BY began::DATE ORDER BY began), 0)::DECIMAL(22,2) AS day_revenue,
       total_revenue < 500000 AS total_below, day_revenue < 500000 AS day_below
FROM (SELECT unnest(generate_series(min(began), max(began), INTERVAL 1 HOUR)) AS began FROM hourly)
LEFT JOIN hourly USING (began)
