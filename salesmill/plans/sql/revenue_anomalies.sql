WITH daily AS (
    SELECT sale_day, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
    FROM (SELECT unnest(generate_series(min(sale_day), DATE '2025-03-18', INTERVAL 1 DAY))::DATE AS sale_day
          FROM matched)
    LEFT JOIN matched USING (sale_day)
    GROUP BY sale_day
),
compared AS (
    SELECT d.sale_day, d.revenue AS day_revenue, list(e.revenue ORDER BY e.revenue) AS earlier
    FROM daily d
    JOIN daily e ON dayofweek(e.sale_day) = dayofweek(d.sale_day) AND d.sale_day - e.sale_day BETWEEN 1 AND 56
    GROUP BY d.sale_day, d.revenue
    HAVING count(*) = 8
)
SELECT sale_day, day_revenue, ((earlier[4] + earlier[5]) * 0.5)::DECIMAL(23,3) AS usual_revenue,
       CASE WHEN usual_revenue <= 0 THEN NULL WHEN day_revenue < usual_revenue * 0.5 THEN 'low'
            WHEN day_revenue > usual_revenue * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
