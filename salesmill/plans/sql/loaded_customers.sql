SELECT line_id,
       (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_id) AS customer_id,
       customer_name, email, city, state, region, segment, TIMESTAMP '2025-03-19 18:00:00' AS created_at
FROM new_customers
WHERE load_id NOT IN (
    SELECT load_id
    FROM new_customers
    WHERE (length(customer_name) <= 150 AND coalesce(length(email), 0) <= 150 AND length(city) <= 100
           AND length(state) <= 50 AND length(region) <= 50 AND length(segment) <= 50) IS NOT TRUE
)
