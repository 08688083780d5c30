SELECT sale_id, sale_date, customer_id, product_id, rep_id, quantity, unit_price, discount, cost_price, status, channel,
       revenue, profit
FROM priced
WHERE sale_date > TIMESTAMP '2024-12-19 18:00:00' AND sale_date <= TIMESTAMP '2025-03-19 18:00:00'
