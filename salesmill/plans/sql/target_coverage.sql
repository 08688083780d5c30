SELECT rep_id, sale_month AS report_month,
       CASE WHEN month_target IS NULL THEN 'no_target' WHEN units IS NULL THEN 'no_sales' ELSE 'both' END AS coverage,
       coalesce(revenue, 0)::DECIMAL(22,2) AS actual_revenue, coalesce(units, 0)::BIGINT AS actual_units,
       month_target AS revenue_target, unit_target,
       100 * actual_revenue / nullif(month_target, 0) AS revenue_pct,
       100 * actual_units / nullif(unit_target, 0) AS unit_pct
FROM (SELECT rep_id, sale_month, sum(revenue) AS revenue, sum(quantity) AS units FROM priced GROUP BY ALL)
FULL JOIN month_targets USING (rep_id, sale_month)
