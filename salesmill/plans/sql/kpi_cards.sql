SELECT sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
       nullif(count(*), 0) AS total_orders, sum(quantity)::BIGINT AS total_units,
       coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS profit_margin_pct,
       coalesce(sum(revenue) / count(*), 0) AS avg_order_value
FROM matched
