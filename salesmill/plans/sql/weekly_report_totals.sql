SELECT DATE '2025-03-24' AS report_week,
       unnest(['kpi_cards', 'revenue_trend', 'revenue_by_category', 'revenue_by_region']) AS dataset,
       unnest([1, count(DISTINCT (sale_day, channel_key)), count(DISTINCT (category_key, sub_category_key)),
               count(DISTINCT region_key)]) AS row_count,
       sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM matched
UNION ALL
SELECT DATE '2025-03-24', 'rep_table', count(*), sum(actual_revenue)::DECIMAL(22,2) FROM rep_view
