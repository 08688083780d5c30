WITH cohorts AS (
    SELECT customer_id, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM matched
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       100 * active_customers / cohort_size AS retention_pct
FROM matched JOIN cohorts USING (customer_id)
GROUP BY cohort_month, sale_month, cohort_size
