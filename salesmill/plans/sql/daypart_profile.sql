SELECT CASE WHEN hour(sale_date) IN (10, 11, 12, 14, 15, 16) THEN 'peak'
            WHEN hour(sale_date) <= 6 THEN 'slow' ELSE 'other' END AS daypart,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_units,
       min(quantity) AS min_quantity, avg(quantity) AS avg_quantity, max(quantity) AS max_quantity
FROM sale_facts
GROUP BY daypart
