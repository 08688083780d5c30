WITH clean AS (
    SELECT message_id, received_at, map(list(field_name), list(text)) AS member
    FROM message_fields
    GROUP BY message_id, received_at
    HAVING count(violation) = 0
),
typed AS MATERIALIZED (
    SELECT message_id,
           coalesce(split_part(member['sale_date'], '.', 1)::TIMESTAMP, received_at) AS sale_date,
           member['customer_id']::BIGINT AS customer_id,
           member['product_id']::BIGINT AS product_id,
           member['rep_id']::BIGINT AS rep_id,
           member['quantity']::INTEGER AS quantity,
           round(member['unit_price']::DECIMAL(38,18), 2)::DECIMAL(10,2) AS unit_price,
           round(coalesce(member['discount'], '0')::DECIMAL(38,18), 2)::DECIMAL(5,2) AS discount,
           round(member['cost_price']::DECIMAL(38,18), 2)::DECIMAL(10,2) AS cost_price,
           coalesce(member['status'], 'Completed') AS status,
           coalesce(member['channel'], 'Direct') AS channel
    FROM clean
)
SELECT *,
       try_cast(round(quantity::DECIMAL(20,0) * unit_price * (1 - discount), 2) AS DECIMAL(12,2)) AS revenue,
       try_cast(round(quantity::DECIMAL(20,0) * (unit_price * (1 - discount) - cost_price), 2) AS DECIMAL(12,2))
           AS profit
FROM typed
SEMI JOIN products USING (product_id)
SEMI JOIN customers USING (customer_id)
SEMI JOIN sales_reps USING (rep_id)
WHERE revenue IS NOT NULL AND profit IS NOT NULL
