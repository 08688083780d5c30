SELECT DISTINCT ON (rep_id, sale_month) rep_id, sale_month, sale_id, sale_date, running_revenue, month_target
FROM (
    SELECT *, (sum(revenue) OVER (PARTITION BY rep_id, sale_month ORDER BY sale_id))::DECIMAL(22,2) AS running_revenue
    FROM priced
)
JOIN month_targets USING (rep_id, sale_month)
WHERE month_target > 0 AND running_revenue >= month_target
ORDER BY rep_id, sale_month, sale_id
