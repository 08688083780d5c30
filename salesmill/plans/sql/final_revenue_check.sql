SELECT count(*) AS total_orders, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue,
       500000::DECIMAL(12,2) AS threshold, total_revenue < 500000 AS is_below
FROM matched
