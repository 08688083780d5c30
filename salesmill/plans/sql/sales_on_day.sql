SELECT sale_id, sale_date, customer_id, product_id, rep_id, quantity, unit_price, discount, cost_price, status, channel,
       revenue, profit
FROM priced
WHERE sale_day = DATE '2025-03-19'
