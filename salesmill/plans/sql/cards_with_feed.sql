SELECT coalesce(sum(revenue), 0)::DECIMAL(22,2) AS total_revenue, count(*) AS total_orders,
       coalesce(sum(revenue) / count(*), 0) AS avg_order_value,
       coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS profit_margin_pct,
       total_revenue < 500000 AS is_below
FROM (SELECT revenue, profit FROM matched UNION ALL SELECT revenue, profit FROM accepted_lines WHERE looked_up)
