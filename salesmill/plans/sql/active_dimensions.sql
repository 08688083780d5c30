SELECT 'product' AS dimension, product_id AS member_id, unit_price, cost_price FROM products WHERE is_active
UNION ALL SELECT 'rep', rep_id, NULL, NULL FROM sales_reps WHERE is_active
UNION ALL SELECT 'customer', customer_id, NULL, NULL FROM customers
