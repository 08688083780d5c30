WITH located AS (
    SELECT sale_month, revenue, c.region AS region_before, coalesce(e.region, c.region) AS region_after
    FROM priced s
    JOIN products USING (product_id)
    JOIN sales_reps USING (rep_id)
    LEFT JOIN customers c ON c.customer_id = s.customer_id
    LEFT JOIN winning_edits e ON e.customer_id = s.customer_id
)
SELECT sale_month, min(spelling) AS region,
       sum(earlier)::DECIMAL(22,2) AS revenue_before, sum(later)::DECIMAL(22,2) AS revenue_after
FROM (
    SELECT sale_month, region_before AS spelling, revenue AS earlier, 0 AS later FROM located
    UNION ALL
    SELECT sale_month, region_after, 0, revenue FROM located
)
WHERE spelling IS NOT NULL
GROUP BY sale_month, lower(strip_accents(rtrim(spelling, ' ')))
