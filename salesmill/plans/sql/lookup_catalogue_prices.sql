SELECT burst_id, line_no, f.product_id,
       coalesce(f.unit_price, p.unit_price) AS unit_price, coalesce(f.cost_price, p.cost_price) AS cost_price,
       f.unit_price IS NULL AND p.product_id IS NOT NULL AS price_looked_up,
       f.cost_price IS NULL AND p.product_id IS NOT NULL AS cost_looked_up
FROM feed_lines f LEFT JOIN products p ON p.product_id = f.product_id
