WITH moves AS (
    SELECT customer_id, edited_at, arg_max(region, edit_id) AS region FROM valid_edits GROUP BY ALL
),
located AS (
    SELECT sale_month, revenue, coalesce(m.region, c.region) AS spelling
    FROM priced s
    JOIN products USING (product_id)
    JOIN sales_reps USING (rep_id)
    LEFT JOIN customers c ON c.customer_id = s.customer_id
    ASOF LEFT JOIN moves m ON m.customer_id = s.customer_id AND s.sale_date >= m.edited_at
)
SELECT sale_month, min(spelling) AS region, sum(revenue)::DECIMAL(22,2) AS total_revenue
FROM located
WHERE spelling IS NOT NULL
GROUP BY sale_month, lower(strip_accents(rtrim(spelling, ' ')))
