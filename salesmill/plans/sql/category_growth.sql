WITH monthly AS (
    SELECT category_key, min(category) AS category, sale_month, sum(revenue)::DECIMAL(22,2) AS revenue
    FROM matched
    GROUP BY category_key, sale_month
)
SELECT c.category, c.sale_month, c.revenue AS total_revenue,
       m.revenue AS prior_month_revenue, y.revenue AS prior_year_revenue,
       CASE WHEN m.revenue > 0 THEN 100 * (c.revenue - m.revenue) / m.revenue END AS month_growth_pct,
       CASE WHEN y.revenue > 0 THEN 100 * (c.revenue - y.revenue) / y.revenue END AS year_growth_pct
FROM monthly c
LEFT JOIN monthly m ON m.category_key = c.category_key AND m.sale_month = c.sale_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category_key = c.category_key AND y.sale_month = c.sale_month - INTERVAL 12 MONTH
