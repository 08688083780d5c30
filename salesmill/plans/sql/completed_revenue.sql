SELECT sale_month, min(region) AS region, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       (sum(revenue) FILTER (status_key = 'completed'))::DECIMAL(22,2) AS completed_revenue,
       (sum(revenue) FILTER (status_key = 'pending'))::DECIMAL(22,2) AS pending_revenue,
       (sum(revenue) FILTER (status_key = 'returned'))::DECIMAL(22,2) AS returned_revenue,
       (sum(revenue) FILTER (status_key NOT IN ('completed', 'pending', 'returned')))::DECIMAL(22,2) AS other_revenue
FROM matched
GROUP BY sale_month, region_key
