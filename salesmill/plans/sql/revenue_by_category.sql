SELECT min(category) AS category, min(sub_category) AS sub_category, sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM matched
GROUP BY category_key, sub_category_key
