WITH catalogue AS (
    SELECT * FROM products
    UNION ALL
    SELECT * FROM late_products ANTI JOIN products USING (product_id)
),
waiting AS (
    SELECT f.* EXCLUDE (sent_at) REPLACE (coalesce(f.unit_price, p.unit_price) AS unit_price,
                                          coalesce(f.cost_price, p.cost_price) AS cost_price)
    FROM feed_lines f
    LEFT JOIN catalogue p ON p.product_id = f.product_id
    WHERE burst_id NOT IN (SELECT burst_id FROM accepted_lines WHERE looked_up)
),
recovered AS (
    SELECT *,
           try_cast(round(quantity::DECIMAL(20,0) * unit_price * (1 - discount), 2) AS DECIMAL(12,2)) AS revenue,
           try_cast(round(quantity::DECIMAL(20,0) * (unit_price * (1 - discount) - cost_price), 2) AS DECIMAL(12,2))
               AS profit
    FROM waiting
    QUALIFY bool_and((
        revenue IS NOT NULL AND profit IS NOT NULL AND sale_date IS NOT NULL
        AND length(status) <= 20 AND length(channel) <= 30
        AND product_id IN (SELECT product_id FROM catalogue)
        AND customer_id IN (SELECT customer_id FROM customers UNION SELECT customer_id FROM late_customers)
        AND rep_id IN (SELECT rep_id FROM sales_reps UNION SELECT rep_id FROM late_reps)
    ) IS TRUE) OVER (PARTITION BY burst_id)
)
SELECT burst_id, line_no,
       (SELECT coalesce(max(sale_id), 0) FROM sale_facts) + (SELECT count(*) FROM accepted_lines WHERE looked_up)
           + row_number() OVER (ORDER BY burst_id, line_no) AS sale_id,
       * EXCLUDE (burst_id, line_no)
FROM recovered
