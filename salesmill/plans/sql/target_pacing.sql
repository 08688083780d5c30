SELECT rep_id, sale_day, day_revenue,
       (sum(day_revenue) OVER (PARTITION BY rep_id, sale_month ORDER BY sale_day))::DECIMAL(22,2) AS month_to_date,
       month_target,
       100 * month_to_date / (nullif(month_target, 0) * day(sale_day) / day(last_day(sale_day))) AS pace_pct
FROM (SELECT rep_id, sale_month, sale_day, sum(revenue)::DECIMAL(22,2) AS day_revenue FROM priced GROUP BY ALL)
LEFT JOIN month_targets USING (rep_id, sale_month)
