SELECT product_id, category, total_orders, "returns", returned_revenue, 100 * "returns" / total_orders AS return_pct,
       100 * sum("returns") OVER same_category / sum(total_orders) OVER same_category AS category_return_pct
FROM (
    SELECT product_id, category, count(*) AS total_orders, count(*) FILTER (status_key = 'returned') AS "returns",
           coalesce(sum(revenue) FILTER (status_key = 'returned'), 0)::DECIMAL(22,2) AS returned_revenue
    FROM priced JOIN products USING (product_id)
    GROUP BY product_id, category
)
WINDOW same_category AS (PARTITION BY lower(strip_accents(rtrim(category, ' '))))
