SELECT sale_month, min(min(region)) OVER (PARTITION BY sale_month, region_key) AS region,
       (row_number() OVER (PARTITION BY sale_month, region_key ORDER BY sum(revenue) DESC, product_id))::INTEGER
           AS place,
       product_id, product_name, sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM matched
GROUP BY sale_month, region_key, product_id, product_name
QUALIFY place <= 10
