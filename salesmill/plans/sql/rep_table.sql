SELECT rep_name, sale_month, actual_revenue, revenue_target, target_achieved_pct FROM rep_view
