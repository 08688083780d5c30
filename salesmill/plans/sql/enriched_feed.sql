SELECT f.* EXCLUDE (sent_at), category, sub_category, c.region, state, city, segment, rep_name, department
FROM sale_feed f
JOIN products USING (product_id)
JOIN customers c USING (customer_id)
JOIN sales_reps USING (rep_id)
