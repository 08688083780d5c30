SELECT *
FROM feed_lines
WHERE product_id IN (SELECT product_id FROM products WHERE is_active)
  AND rep_id IN (SELECT rep_id FROM sales_reps WHERE is_active)
  AND customer_id IN (SELECT customer_id FROM customers)
