SELECT customer_id, row_number() OVER ranking AS place, total_orders, total_revenue,
       (sum(total_revenue) OVER ranking)::DECIMAL(22,2) AS cumulative_revenue,
       coalesce(100 * sum(total_revenue) OVER ranking / nullif(sum(total_revenue) OVER (), 0), 0) AS cumulative_pct
FROM (
    SELECT customer_id, count(*) AS total_orders, sum(revenue)::DECIMAL(22,2) AS total_revenue
    FROM matched
    GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY total_revenue DESC, customer_id)
