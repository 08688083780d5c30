SELECT line_id,
       (SELECT coalesce(max(target_id), 0) FROM rep_targets) + row_number() OVER (ORDER BY line_id) AS target_id,
       rep_id, DATE '2025-03-01' AS target_month, revenue_target::DECIMAL(12,2) AS revenue_target, unit_target
FROM new_targets
WHERE load_id NOT IN (
    SELECT load_id
    FROM new_targets
    WHERE (rep_id IN (SELECT rep_id FROM sales_reps) AND abs(revenue_target) < 10000000000
           AND unit_target IS NOT NULL) IS NOT TRUE
)
