SELECT sale_id, sale_date, customer_id, product_id, rep_id, quantity, unit_price, discount, cost_price, status, channel,
       revenue, profit, product_name, category, sub_category, customer_name, city, state, region, segment,
       rep_name, department, rep_region
FROM matched
