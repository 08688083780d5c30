SELECT rep_id, target_month,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows,
       CASE WHEN rep_id IS NULL THEN 'null_key' WHEN stored_rows > 0 AND incoming_rows > 0 THEN 'already_stored'
            WHEN incoming_rows > 1 THEN 'repeated_in_batch' ELSE 'repeated_in_store' END AS problem
FROM (
    SELECT rep_id, date_trunc('month', target_month)::DATE AS target_month, true AS is_stored FROM rep_targets
    UNION ALL
    SELECT rep_id, DATE '2025-03-01', false FROM new_targets
)
GROUP BY rep_id, target_month
HAVING rep_id IS NULL OR count(*) > 1
