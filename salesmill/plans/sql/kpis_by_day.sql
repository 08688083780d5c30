SELECT sale_day,
       count(revenue) AS orders_today,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue_today,
       coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit_today,
       coalesce(sign(sum(revenue)) * (((abs(sum(revenue)) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
           * 0.000001, 0)::DECIMAL(16,6) AS avg_order_value,
       sum((status_key = 'returned')::INTEGER)::BIGINT AS "returns"
FROM priced
GROUP BY sale_day
