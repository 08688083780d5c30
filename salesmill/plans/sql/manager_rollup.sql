WITH RECURSIVE reps AS (
    SELECT rep_id, manager_name,
           lower(strip_accents(rtrim(rep_name, ' '))) AS own_key,
           lower(strip_accents(rtrim(manager_name, ' '))) AS manager_key
    FROM sales_reps
),
under (manager_key, rep_id, own_key) AS (
    SELECT manager_key, rep_id, own_key FROM reps WHERE manager_key IS NOT NULL
    UNION
    SELECT u.manager_key, r.rep_id, r.own_key FROM under u JOIN reps r ON r.manager_key = u.own_key
)
SELECT manager_name, direct_reps, count(*) AS team_reps,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS team_revenue, coalesce(sum(target), 0)::DECIMAL(22,2) AS team_target
FROM (SELECT manager_key, min(manager_name) AS manager_name, count(*) AS direct_reps FROM reps GROUP BY manager_key)
JOIN under USING (manager_key)
LEFT JOIN (SELECT rep_id, sum(revenue) AS revenue FROM priced GROUP BY rep_id) USING (rep_id)
LEFT JOIN (SELECT rep_id, sum(revenue_target) AS target FROM rep_targets GROUP BY rep_id) USING (rep_id)
GROUP BY manager_name, direct_reps
