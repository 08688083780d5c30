WITH missed AS (
    SELECT rep_id, sale_month, month_target - coalesce(sum(revenue), 0) AS gap
    FROM month_targets LEFT JOIN priced USING (rep_id, sale_month)
    WHERE month_target > 0 AND sale_month < DATE '2025-03-01'
    GROUP BY rep_id, sale_month, month_target
    HAVING gap > 0
),
starts AS (
    SELECT rep_id, sale_month AS first_month
    FROM missed m
    WHERE NOT EXISTS (FROM missed e WHERE e.rep_id = m.rep_id AND e.sale_month = m.sale_month - INTERVAL 1 MONTH)
)
SELECT m.rep_id, first_month, max(sale_month) AS last_month, count(*)::INTEGER AS month_count,
       sum(gap)::DECIMAL(22,2) AS shortfall
FROM missed m ASOF JOIN starts s ON s.rep_id = m.rep_id AND m.sale_month >= s.first_month
GROUP BY m.rep_id, first_month
