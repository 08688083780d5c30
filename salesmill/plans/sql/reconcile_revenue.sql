SELECT sale_month, sum(revenue)::DECIMAL(22,2) AS fact_revenue,
       sum(if(is_matched, revenue, 0))::DECIMAL(22,2) AS summary_revenue,
       sum(if(is_matched, 0, revenue))::DECIMAL(22,2) AS unmatched_revenue,
       sum(if(has_rep, revenue * countings, 0))::DECIMAL(22,2) AS rep_view_revenue,
       sum(if(has_rep, 0, revenue))::DECIMAL(22,2) AS unknown_rep_revenue,
       sum(if(has_rep, revenue * (countings - 1), 0))::DECIMAL(22,2) AS overcounted_revenue
FROM (
    SELECT sale_month, revenue,
           sale_id IN (SELECT sale_id FROM matched) AS is_matched,
           rep_id IN (SELECT rep_id FROM sales_reps) AS has_rep,
           greatest(1, (SELECT count(*) FROM rep_targets t
                        WHERE t.rep_id = s.rep_id AND date_trunc('month', t.target_month) = s.sale_month)) AS countings
    FROM priced s
)
GROUP BY sale_month
