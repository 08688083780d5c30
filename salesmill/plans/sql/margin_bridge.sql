SELECT sale_month, min(category) AS category,
       sum(units * list_price)::DECIMAL(30,2) AS list_value,
       sum(units * (unit_price - list_price))::DECIMAL(30,2) AS price_variance,
       sum(units * unit_price - revenue)::DECIMAL(30,2) AS discount_given,
       sum(revenue)::DECIMAL(22,2) AS total_revenue,
       sum(units * cost_price)::DECIMAL(30,2) AS total_cost,
       sum(profit - (revenue - units * cost_price))::DECIMAL(22,2) AS rounding_gap,
       sum(profit)::DECIMAL(22,2) AS total_profit
FROM (SELECT *, quantity::DECIMAL(20,0) AS units FROM matched)
GROUP BY sale_month, category_key
