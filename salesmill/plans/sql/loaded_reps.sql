SELECT line_id,
       (SELECT coalesce(max(rep_id), 0) FROM sales_reps) + row_number() OVER (ORDER BY line_id) AS rep_id,
       rep_name, department, manager_name, region, true AS is_active
FROM new_reps
WHERE load_id NOT IN (
    SELECT load_id
    FROM new_reps
    WHERE (length(rep_name) <= 100 AND length(department) <= 50 AND coalesce(length(manager_name), 0) <= 100
           AND length(region) <= 50) IS NOT TRUE
)
