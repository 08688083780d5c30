SELECT row_number() OVER (ORDER BY target_achieved_pct DESC NULLS LAST, rep_id, sale_month, revenue_target,
                                   unit_target) AS place,
       rep_id, rep_name, sale_month, actual_revenue, revenue_target, unit_target, target_achieved_pct
FROM rep_view
