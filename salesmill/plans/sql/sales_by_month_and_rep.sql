SELECT sale_month, rep_id, count(*) AS row_count, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       sum(quantity)::BIGINT AS total_units,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM priced
GROUP BY sale_month, rep_id
