SELECT sale_id, min(sale_id) OVER same_posting AS original_sale_id, count(*) OVER same_posting AS postings, revenue
FROM priced
WINDOW same_posting AS (PARTITION BY sale_date, customer_id, product_id, rep_id, quantity, unit_price, discount,
                                     cost_price, status_key, channel_key)
QUALIFY sale_id > original_sale_id
